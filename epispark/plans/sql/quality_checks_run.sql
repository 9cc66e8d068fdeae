SELECT 'cases' AS item, count(*) AS item_count FROM cases
UNION ALL SELECT 'lab_results', count(*) FROM lab_results
UNION ALL SELECT 'contacts', count(*) FROM contacts
UNION ALL SELECT 'jurisdictions', count(*) FROM jurisdictions
UNION ALL SELECT 'duplicate_case_ids', count(*) FROM (SELECT case_id FROM cases GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'orphan_lab_case_ids', count(*)
    FROM (SELECT case_id FROM lab_results EXCEPT SELECT case_id FROM cases)
UNION ALL SELECT 'onset_after_report', count(*) FROM raw_cases WHERE onset > reported
UNION ALL SELECT 'invalid_codes', count(*) FROM cases
    WHERE false IN (
        sex IN ('M', 'F', 'U'), hospitalized IN ('Y', 'N', 'U'), icu_admission IN ('Y', 'N', 'U'),
        died IN ('Y', 'N', 'U'), case_status IN ('Confirmed', 'Probable', 'Suspect')
    )
UNION ALL SELECT 'icu_not_hospitalized', count(*) FROM cases
    WHERE icu_admission = 'Y' AND (hospitalized = 'N' OR hospitalized IS NULL)
