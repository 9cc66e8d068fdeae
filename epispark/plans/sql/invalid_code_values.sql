WITH codes AS (
    SELECT 'cases' AS table_name, field, code, received_at
    FROM raw_cases UNPIVOT (code FOR field IN (
        sex, hospitalized, icu_admission, died, imported_flag, outbreak_associated, case_status,
        investigation_status
    ))
    UNION ALL SELECT 'lab_results', 'result', result, received_at FROM raw_labs
    UNION ALL SELECT 'contacts', 'became_case', became_case, received_at FROM raw_contacts
)
SELECT table_name, field, code AS invalid_value,
    count(*) AS row_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM codes
WHERE NOT CASE
    WHEN field = 'sex' THEN code IN ('M', 'F', 'U')
    WHEN field IN ('hospitalized', 'icu_admission', 'died') THEN code IN ('Y', 'N', 'U')
    WHEN field IN ('imported_flag', 'outbreak_associated') THEN code IN ('Y', 'N')
    WHEN field = 'case_status' THEN code IN ('Confirmed', 'Probable', 'Suspect')
    WHEN field = 'investigation_status'
        THEN code IN ('Open', 'In Progress', 'Complete', 'Closed', 'Unable to Complete')
    WHEN field = 'result' THEN code IN ('Positive', 'Negative', 'Indeterminate', 'Pending')
    WHEN field = 'became_case' THEN code IN ('Y', 'N', 'Unknown')
END
GROUP BY ALL
