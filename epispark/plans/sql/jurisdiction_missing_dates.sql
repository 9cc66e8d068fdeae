SELECT jurisdiction_id,
    count(*) AS total_records,
    round((avg(completeness_score))::DECIMAL(30, 10), 1)::DOUBLE AS avg_completeness_score,
    count(*) FILTER (report_date IS NULL) AS missing_report_date,
    count(*) FILTER (onset_date IS NULL) AS missing_onset_date
FROM kept_cases
GROUP BY ALL
