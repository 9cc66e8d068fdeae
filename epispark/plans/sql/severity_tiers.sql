SELECT disease_name,
    CASE 'Y'
        WHEN died THEN '4 — Fatal'
        WHEN icu_admission THEN '3 — ICU'
        WHEN hospitalized THEN '2 — Hospitalized'
        ELSE '1 — Not Hospitalized'
    END AS severity_tier,
    count(*) AS case_count,
    round((100 * count(*) / sum(count(*)) OVER disease)::DECIMAL(30, 10), 1)::DOUBLE AS pct_of_disease,
    round((avg(age_years))::DECIMAL(30, 10), 1)::DOUBLE AS mean_age
FROM kept_cases
GROUP BY disease_name, severity_tier
WINDOW disease AS (PARTITION BY disease_name)
