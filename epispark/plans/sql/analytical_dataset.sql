SELECT case_id, disease_name, c.jurisdiction_id, j.* EXCLUDE (jurisdiction_id), report_year,
    (SELECT count(*) FROM kept_labs l WHERE l.case_id = c.case_id) AS n_lab_tests,
    EXISTS (FROM kept_labs l WHERE l.case_id = c.case_id AND result = 'Positive')::INT AS any_positive,
    (SELECT min(days_to_result) FROM kept_labs l WHERE l.case_id = c.case_id) AS days_to_first_result,
    (SELECT count(*) FROM kept_contacts t WHERE t.case_id = c.case_id) AS n_contacts_identified,
    (SELECT count(*) FROM kept_contacts t WHERE t.case_id = c.case_id AND became_case = 'Y')
        AS n_contacts_became_case,
    (SELECT count(*) FROM kept_contacts t WHERE t.case_id = c.case_id AND contact_status = 'Lost to Follow-up')
        AS n_lost_to_followup,
    if(hospitalized = 'Y', 1, 0) AS hospitalized_binary,
    if(died = 'Y', 1, 0) AS died_binary,
    if(case_status = 'Confirmed', 1, 0) AS confirmed_binary,
    if(investigation_status IN ('Complete', 'Closed'), 1, 0) AS investigation_complete_binary
FROM tidy_cases c LEFT JOIN jurisdictions j ON c.jurisdiction_id = j.jurisdiction_id
