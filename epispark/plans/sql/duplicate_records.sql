WITH ids AS (
    SELECT 'cases' AS table_name, row_no, case_id AS record_id FROM cases
    UNION ALL SELECT 'lab_results', row_no, lab_id FROM lab_results
    UNION ALL SELECT 'contacts', row_no, contact_id FROM contacts
)
SELECT *,
    count(*) OVER (PARTITION BY table_name, record_id) AS copies,
    row_number() OVER (PARTITION BY table_name, record_id ORDER BY row_no) AS occurrence
FROM ids
QUALIFY copies > 1
