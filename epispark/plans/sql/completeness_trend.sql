WITH weeks AS (
    SELECT report_year, epi_week_num, epi_week_label,
        count(*) AS total_records,
        round((avg(completeness_score))::DECIMAL(30, 10), 1)::DOUBLE AS avg_completeness
    FROM dated_cases
    GROUP BY ALL
)
SELECT * EXCLUDE (epi_week_num),
    lag(avg_completeness) OVER (ORDER BY report_year, epi_week_num, epi_week_label) AS prior_week_completeness,
    round(avg_completeness - prior_week_completeness, 1) AS completeness_change,
    if(completeness_change < -5, 'ALERT — Completeness Drop', 'Within Expected Range') AS quality_alert
FROM weeks
