WITH weeks AS (
    SELECT epi_year, epi_week_num, epi_week_label, disease_name,
        count(*) AS case_count,
        count(*) FILTER (case_status = 'Confirmed') AS confirmed_cases,
        count(*) FILTER (hospitalized = 'Y') AS hospitalized_count,
        count(*) FILTER (died = 'Y') AS death_count
    FROM dated_cases
    WHERE disease_name IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    round((100 * death_count / case_count)::DECIMAL(30, 10), 1)::DOUBLE AS case_fatality_rate,
    round((100 * hospitalized_count / case_count)::DECIMAL(30, 10), 1)::DOUBLE AS hospitalization_rate,
    lag(case_count) OVER (PARTITION BY disease_name ORDER BY epi_year, epi_week_num) AS prior_week_count,
    case_count - prior_week_count AS wow_change,
    round((100 * wow_change / prior_week_count)::DECIMAL(30, 10), 1)::DOUBLE AS wow_pct_change
FROM weeks
