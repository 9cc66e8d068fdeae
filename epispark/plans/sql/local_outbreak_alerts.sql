WITH weeks AS (
    SELECT jurisdiction_id, disease_name, isoyear(week_start)::INT AS epi_year,
        week(week_start)::INT AS epi_week_num, case_count AS current_count
    FROM local_weeks
),
wanted AS (
    SELECT *, epi_year - unnest([1, 2, 3]) AS earlier_year, least(epi_week_num, 52) AS earlier_week
    FROM weeks
    WHERE epi_year = (SELECT max(report_year) FROM dated_cases)
),
baselines AS (
    SELECT w.* EXCLUDE (earlier_year, earlier_week),
        avg(coalesce(e.current_count, 0)) AS baseline_mean,
        stddev_samp(coalesce(e.current_count, 0)) AS baseline_sd
    FROM wanted w LEFT JOIN weeks e
        ON e.jurisdiction_id = w.jurisdiction_id AND e.disease_name = w.disease_name
        AND e.epi_year = earlier_year AND e.epi_week_num = earlier_week
    GROUP BY ALL
)
SELECT *, CASE
    WHEN current_count > round(baseline_mean + 3 * baseline_sd, 9) THEN 'HIGH ALERT'
    WHEN current_count > round(baseline_mean + 2 * baseline_sd, 9) THEN 'ALERT'
    ELSE 'Within Expected Range'
END AS alert_status
FROM baselines
