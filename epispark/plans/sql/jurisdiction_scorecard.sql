WITH tallied AS (
    SELECT *,
        EXISTS (FROM kept_labs l WHERE l.case_id = c.case_id AND result = 'Positive') AS positive,
        (SELECT count(*) FROM kept_contacts t WHERE t.case_id = c.case_id) AS traced,
        (SELECT count(*) FROM kept_contacts t
            WHERE t.case_id = c.case_id AND contact_status = 'Lost to Follow-up') AS lost
    FROM kept_cases c
)
SELECT jurisdiction_id, jurisdiction_name,
    count(case_id) AS case_count,
    100000 * count(case_id) / nullif(population_2022, 0) AS cases_per_100k,
    avg(completeness_score) AS avg_completeness,
    100 * avg((days_to_close <= 21)::INT) FILTER (investigation_status IN ('Complete', 'Closed'))
        AS pct_closed_21d,
    100 * avg(positive::INT) AS pct_lab_positive,
    100 * avg((traced > 0)::INT) AS pct_traced,
    100 * sum(lost) / nullif(sum(traced), 0) AS pct_contacts_lost
FROM jurisdictions LEFT JOIN tallied USING (jurisdiction_id)
GROUP BY jurisdiction_id, jurisdiction_name, population_2022
