WITH known AS (
    SELECT *, avg((hospitalized = 'Y')::INT) OVER (PARTITION BY disease_name, age_group) AS usual_rate
    FROM tidy_cases
    WHERE hospitalized IN ('Y', 'N')
)
SELECT jurisdiction_id,
    count(*) AS case_count,
    count(*) FILTER (hospitalized = 'Y') AS admissions,
    sum(usual_rate) AS expected_admissions,
    admissions / nullif(expected_admissions, 0) AS admission_ratio,
    greatest(sqrt(admissions) - 0.98, 0) ** 2 / nullif(expected_admissions, 0) AS lower_bound,
    (sqrt(admissions + 1) + 0.98) ** 2 / nullif(expected_admissions, 0) AS upper_bound
FROM known
GROUP BY jurisdiction_id
