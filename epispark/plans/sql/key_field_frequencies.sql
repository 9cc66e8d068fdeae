SELECT field, field_value,
    count(*) AS frequency,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS pct,
    sum(count(*)) OVER (PARTITION BY field ORDER BY field_value NULLS FIRST)::BIGINT AS cumulative_frequency
FROM (SELECT COLUMNS(*)::VARCHAR FROM tidy_cases) UNPIVOT INCLUDE NULLS (
    field_value FOR field IN (report_date, onset_date, age_group, sex, race_ethnicity, hospitalized, died)
)
GROUP BY field, field_value
