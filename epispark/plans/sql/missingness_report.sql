WITH cells AS (
    SELECT 'cases' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cases) UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lab_results', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lab_results) UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contacts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts) UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(*)))
)
SELECT table_name, field,
    count(*) AS total_records,
    count(*) FILTER (cell IS NULL) AS missing_count,
    round((100 * missing_count / total_records)::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing,
    round((100 * count(cell) / total_records)::DECIMAL(30, 10), 1)::DOUBLE AS completeness_pct,
    CASE
        WHEN pct_missing > 20 THEN 'ALERT — >20% missing'
        WHEN pct_missing > 10 THEN 'WARNING — >10% missing'
        ELSE 'OK'
    END AS status
FROM cells
WHERE field NOT IN ('row_no', 'received_at')
GROUP BY table_name, field
