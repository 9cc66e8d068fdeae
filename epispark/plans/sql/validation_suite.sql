WITH counted AS (
    SELECT 'cases' AS table_name, count(*) AS total_rows, unnest(map_entries(MAP {
        'duplicate case_id': count(*) FILTER (case_id IN (SELECT case_id FROM cases GROUP BY 1 HAVING count(*) > 1)),
        'orphan jurisdiction_id':
            count(*) FILTER ((jurisdiction_id IN (SELECT jurisdiction_id FROM jurisdictions)) IS NOT TRUE),
        'code sex': count(*) FILTER (sex NOT IN ('M', 'F', 'U')),
        'code hospitalized': count(*) FILTER (hospitalized NOT IN ('Y', 'N', 'U')),
        'code icu_admission': count(*) FILTER (icu_admission NOT IN ('Y', 'N', 'U')),
        'code died': count(*) FILTER (died NOT IN ('Y', 'N', 'U')),
        'code imported_flag': count(*) FILTER (imported_flag NOT IN ('Y', 'N')),
        'code outbreak_associated': count(*) FILTER (outbreak_associated NOT IN ('Y', 'N')),
        'code case_status': count(*) FILTER (case_status NOT IN ('Confirmed', 'Probable', 'Suspect')),
        'code investigation_status': count(*) FILTER (
            investigation_status NOT IN ('Open', 'In Progress', 'Complete', 'Closed', 'Unable to Complete')
        ),
        'date_order onset_date': count(*) FILTER (onset > reported),
        'conditional icu_admission': count(*) FILTER (icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y')
    })) AS finding
    FROM raw_cases
    UNION ALL
    SELECT 'lab_results', count(*), unnest(map_entries(MAP {
        'duplicate lab_id': count(*) FILTER (lab_id IN (SELECT lab_id FROM lab_results GROUP BY 1 HAVING count(*) > 1)),
        'orphan case_id': count(*) FILTER ((case_id IN (SELECT case_id FROM cases)) IS NOT TRUE),
        'code result': count(*) FILTER (result NOT IN ('Positive', 'Negative', 'Indeterminate', 'Pending')),
        'date_order collection_date': count(*) FILTER (collected > resulted)
    }))
    FROM raw_labs
    UNION ALL
    SELECT 'contacts', count(*), unnest(map_entries(MAP {
        'duplicate contact_id':
            count(*) FILTER (contact_id IN (SELECT contact_id FROM contacts GROUP BY 1 HAVING count(*) > 1)),
        'orphan case_id': count(*) FILTER ((case_id IN (SELECT case_id FROM cases)) IS NOT TRUE)
    }))
    FROM contacts
)
SELECT split_part(finding.key, ' ', 1) AS check_name, table_name, split_part(finding.key, ' ', 2) AS field,
    finding.value AS violations, total_rows
FROM counted
