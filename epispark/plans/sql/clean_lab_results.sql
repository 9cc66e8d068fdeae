SELECT lab_id, case_id, specimen_type, collected AS collection_date, resulted AS result_date, test_type,
    if(k.result NOT IN ('Positive', 'Negative', 'Pending'), 'Indeterminate', k.result) AS result,
    pathogen_detected, lab_name, days_to_result,
    ((k.collection_date IS NOT NULL AND collected IS NULL)
        OR (k.result_date IS NOT NULL AND resulted IS NULL))::INT AS date_parse_errors
FROM kept_labs k
