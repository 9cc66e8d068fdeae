SELECT disease_name, age_group, sex,
    count(*) AS case_count,
    round((100 * count(*) / sum(count(*)) OVER disease)::DECIMAL(30, 10), 1)::DOUBLE AS pct_of_disease
FROM tidy_cases
WHERE age_group IS NOT NULL AND sex IS NOT NULL
GROUP BY disease_name, age_group, sex
WINDOW disease AS (PARTITION BY disease_name)
