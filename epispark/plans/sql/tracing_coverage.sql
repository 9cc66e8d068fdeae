WITH traced AS (
    SELECT disease_name, (SELECT count(*) FROM kept_contacts t WHERE t.case_id = c.case_id) AS n
    FROM kept_cases c
)
SELECT disease_name,
    count(*) AS total_cases,
    count(*) FILTER (n > 0) AS cases_with_contacts,
    round((100 * cases_with_contacts / total_cases)::DECIMAL(30, 10), 1)::DOUBLE AS pct_cases_traced,
    sum(n)::BIGINT AS total_contacts,
    round((avg(nullif(n, 0)))::DECIMAL(30, 10), 1)::DOUBLE AS avg_contacts_per_case
FROM traced
GROUP BY disease_name
