SELECT field, total AS total_records, missing AS missing_count,
    round((100 * missing / nullif(total, 0))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing,
    round((100 * (total - missing) / nullif(total, 0))::DECIMAL(30, 10), 1)::DOUBLE AS completeness_pct
FROM cleaned_nulls
ORDER BY pct_missing DESC, field
LIMIT 10
