SELECT disease_name, jurisdiction_id, outbreak_associated,
    count(*) AS case_count,
    round((100 * count(*) / sum(count(*)) OVER disease)::DECIMAL(30, 10), 1)::DOUBLE AS pct_of_disease
FROM kept_cases
WHERE outbreak_associated IS NOT NULL
GROUP BY disease_name, jurisdiction_id, outbreak_associated
WINDOW disease AS (PARTITION BY disease_name)
