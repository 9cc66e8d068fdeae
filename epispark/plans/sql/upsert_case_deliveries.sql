WITH delivered AS (
    SELECT fields[1] AS case_id, fields[3] AS disease_name, fields[4] AS report_date, fields[15] AS case_status,
        fields[16] AS investigation_status, fields[18]::DOUBLE AS days_to_close, line_id
    FROM split_lines
    WHERE line_no > 1 AND sound AND fields[1] IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1])
)
SELECT * EXCLUDE (line_id),
    if(case_id IN (SELECT case_id FROM cases), 'updated', 'inserted') AS merge_action, line_id
FROM delivered
UNION ALL
SELECT case_id, disease_name, report_date, case_status, investigation_status, days_to_close, 'kept', NULL
FROM kept_cases ANTI JOIN delivered USING (case_id)
