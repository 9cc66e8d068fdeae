WITH pairs AS (
    SELECT 'disease' AS tabulation, disease_name AS row_value, NULL::VARCHAR AS col_value FROM tidy_cases
    UNION ALL SELECT 'disease_year', disease_name, epi_year::VARCHAR FROM tidy_cases
    UNION ALL SELECT 'age_sex', age_group, sex FROM tidy_cases
    UNION ALL SELECT 'disease_hospitalized', disease_name, hospitalized FROM tidy_cases
    UNION ALL SELECT 'disease_died', disease_name, died FROM tidy_cases
),
cells AS (
    SELECT *, count(*) AS frequency
    FROM pairs
    WHERE row_value IS NOT NULL AND (col_value IS NOT NULL OR tabulation = 'disease')
    GROUP BY ALL
)
SELECT *,
    100 * frequency / sum(frequency) OVER (PARTITION BY tabulation) AS pct_total,
    CASE WHEN tabulation != 'disease'
        THEN 100 * frequency / sum(frequency) OVER (PARTITION BY tabulation, col_value) END AS pct_column,
    CASE WHEN tabulation = 'age_sex'
        THEN 100 * frequency / sum(frequency) OVER (PARTITION BY tabulation, row_value) END AS pct_row
FROM cells
