SELECT field,
    count(*) FILTER (cell IS NULL) AS missing_count,
    round((100 * missing_count / count(*))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing,
    pct_missing > 10 AS needs_attention
FROM (SELECT COLUMNS(*)::VARCHAR FROM cases) UNPIVOT INCLUDE NULLS (
    cell FOR field IN (disease_code, report_date, onset_date, age_years, sex, hospitalized, investigation_status)
)
GROUP BY field
