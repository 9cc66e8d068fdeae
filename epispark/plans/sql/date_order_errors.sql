SELECT 'cases' AS table_name, row_no, case_id AS record_id, onset AS start_date, reported AS end_date,
    (onset - reported)::INT AS days_reversed
FROM raw_cases
WHERE onset > reported
UNION ALL
SELECT 'lab_results', row_no, lab_id, collected, resulted, (collected - resulted)::INT
FROM raw_labs
WHERE collected > resulted
