WITH cells AS (
    SELECT 'cases' AS table_name, case_id AS id, row_no, received_at, field, cell
    FROM (SELECT row_no, received_at, COLUMNS(* EXCLUDE (row_no, received_at))::VARCHAR FROM cases)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_no, received_at, case_id))))
    UNION ALL
    SELECT 'lab_results', lab_id, row_no, received_at, field, cell
    FROM (SELECT row_no, received_at, COLUMNS(* EXCLUDE (row_no, received_at))::VARCHAR FROM lab_results)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_no, received_at, lab_id))))
    UNION ALL
    SELECT 'contacts', contact_id, row_no, received_at, field, cell
    FROM (SELECT row_no, received_at, COLUMNS(* EXCLUDE (row_no, received_at))::VARCHAR FROM contacts)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_no, received_at, contact_id))))
),
ends AS (
    SELECT table_name, id, field,
        first(cell ORDER BY row_no) AS was, last(cell ORDER BY received_at, row_no) AS became
    FROM cells
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT table_name, field,
    count(*) AS repeated_records,
    count(became) FILTER (was IS NULL) AS filled_in,
    count(*) FILTER (was != became) AS changed,
    count(was) FILTER (became IS NULL) AS blanked
FROM ends
GROUP BY ALL
