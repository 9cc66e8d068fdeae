WITH judged_cases AS (
    SELECT 'cases' AS table_name, row_no, case_id AS id, CASE
        WHEN (disease_code || disease_name || report_source || jurisdiction_id || case_status
            || investigation_status || data_source) IS NULL THEN 'not_null'
        WHEN sex NOT IN ('M', 'F', 'U') OR hospitalized NOT IN ('Y', 'N', 'U')
            OR icu_admission NOT IN ('Y', 'N', 'U') OR died NOT IN ('Y', 'N', 'U')
            OR case_status NOT IN ('Confirmed', 'Probable', 'Suspect')
            OR completeness_score NOT BETWEEN 0 AND 100 THEN 'check'
    END AS fault
    FROM cases
),
judged AS (
    FROM judged_cases
    UNION ALL
    SELECT 'lab_results', row_no, lab_id, CASE
        WHEN (case_id || specimen_type || test_type || result || lab_name) IS NULL THEN 'not_null'
        WHEN result NOT IN ('Positive', 'Negative', 'Indeterminate', 'Pending') THEN 'check'
        WHEN case_id NOT IN (SELECT id FROM judged_cases WHERE fault IS NULL) THEN 'foreign_key'
    END
    FROM lab_results
    UNION ALL
    SELECT 'contacts', row_no, contact_id, CASE
        WHEN (case_id || contact_status) IS NULL THEN 'not_null'
        WHEN case_id NOT IN (SELECT id FROM judged_cases WHERE fault IS NULL) THEN 'foreign_key'
    END
    FROM contacts
    UNION ALL
    SELECT 'jurisdictions', 0, jurisdiction_id, CASE
        WHEN (jurisdiction_id || jurisdiction_name || region || population_2022 || urban_rural_class
            || health_department_capacity) IS NULL THEN 'not_null'
    END
    FROM jurisdictions
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY table_name, id, fault ORDER BY row_no) AS n FROM judged)
SELECT table_name, coalesce(fault, if(n = 1, 'loaded', 'primary_key')) AS outcome, count(*) AS row_count
FROM numbered
GROUP BY ALL
