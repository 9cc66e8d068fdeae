SELECT case_id, jurisdiction_id, disease_name,
    count(*) OVER stratum AS stratum_size,
    (stratum_size + 99) // 100 AS sample_size,
    stratum_size / sample_size AS sample_weight
FROM kept_cases
WINDOW stratum AS (PARTITION BY jurisdiction_id, disease_name)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || case_id)) <= sample_size
