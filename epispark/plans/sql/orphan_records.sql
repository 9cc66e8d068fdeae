WITH orphans AS (
    SELECT 'cases' AS table_name, row_no, case_id AS record_id, jurisdiction_id AS missing_key
    FROM cases ANTI JOIN jurisdictions USING (jurisdiction_id)
    UNION ALL SELECT 'lab_results', row_no, lab_id, case_id FROM lab_results ANTI JOIN cases USING (case_id)
    UNION ALL SELECT 'contacts', row_no, contact_id, case_id FROM contacts ANTI JOIN cases USING (case_id)
)
SELECT *, count(*) OVER (PARTITION BY table_name, missing_key) AS rows_with_key FROM orphans
