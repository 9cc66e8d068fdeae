WITH weeks AS (
    SELECT disease_name, epi_year, epi_week_num,
        count(*) AS current_count,
        avg(count(*)) OVER same_week AS mean,
        (max(count(*)) OVER same_week - min(count(*)) OVER same_week) / 4 AS spread
    FROM dated_cases
    WHERE disease_name IS NOT NULL
    GROUP BY disease_name, epi_year, epi_week_num
    WINDOW same_week AS (PARTITION BY disease_name, epi_week_num)
)
SELECT * EXCLUDE (mean, spread),
    round(mean::DECIMAL(30, 10), 1)::DOUBLE AS historical_mean,
    round((mean + 2 * spread)::DECIMAL(30, 10), 1)::DOUBLE AS alert_threshold_2sd,
    round((mean + 3 * spread)::DECIMAL(30, 10), 1)::DOUBLE AS alert_threshold_3sd,
    CASE
        WHEN current_count > mean + 3 * spread THEN 'HIGH ALERT'
        WHEN current_count > mean + 2 * spread THEN 'ALERT'
        ELSE 'Within Expected Range'
    END AS alert_status
FROM weeks
WHERE epi_year = (SELECT max(report_year) FROM dated_cases)
