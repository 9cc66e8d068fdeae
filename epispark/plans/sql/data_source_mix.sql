SELECT data_source,
    count(*) AS case_count,
    round((100 * count(*) / (SELECT count(*) FROM kept_cases))::DECIMAL(30, 10), 1)::DOUBLE AS pct_of_total,
    round((avg(completeness_score))::DECIMAL(30, 10), 1)::DOUBLE AS avg_completeness,
    count(*) FILTER (reported IS NULL) AS missing_report_date
FROM kept_cases
GROUP BY data_source
