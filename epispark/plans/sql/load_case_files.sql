SELECT line_id, file_name,
    fields[1] AS case_id,
    fields[2] AS disease_code,
    fields[3] AS disease_name,
    fields[4] AS report_date,
    fields[5] AS onset_date,
    fields[6] AS report_source,
    fields[7] AS jurisdiction_id,
    CASE WHEN regexp_full_match(fields[8], '-?\d+(\.\d+)?') THEN fields[8]::DOUBLE END AS age_years,
    fields[9] AS age_group,
    fields[10] AS sex,
    fields[11] AS race_ethnicity,
    fields[12] AS hospitalized,
    fields[13] AS icu_admission,
    fields[14] AS died,
    fields[15] AS case_status,
    fields[16] AS investigation_status,
    fields[17] AS close_date,
    CASE WHEN regexp_full_match(fields[18], '-?\d+(\.\d+)?') THEN fields[18]::DOUBLE END AS days_to_close,
    fields[19] AS imported_flag,
    fields[20] AS outbreak_associated,
    fields[21] AS data_source,
    CASE WHEN regexp_full_match(fields[22], '-?\d+(\.\d+)?') THEN fields[22]::DOUBLE END AS completeness_score,
    NOT sound AS malformed
FROM split_lines
WHERE line_no != 1 AND line_text != ''
