WITH cells AS (
    SELECT 'cases' AS table_name, 'cases_raw.csv' AS source_file, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cases) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lab_results', 'lab_results_raw.csv', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lab_results) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contacts', 'contacts_raw.csv', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'jurisdictions', 'jurisdictions.csv', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM jurisdictions) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, source_file,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    CASE WHEN column_name NOT IN (
        'row_no', 'received_at', 'age_years', 'days_to_close', 'completeness_score', 'days_to_result',
        'days_monitored', 'population_2022'
    ) THEN coalesce(sum(length(cell)), 0)::BIGINT END AS total_chars
FROM cells
GROUP BY table_name, column_name, source_file
