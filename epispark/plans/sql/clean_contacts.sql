SELECT contact_id, case_id, identified AS contact_date, exposure_setting, contact_status,
    if(k.became_case NOT IN ('Y', 'N'), 'Unknown', k.became_case) AS became_case,
    days_monitored,
    (k.contact_date IS NOT NULL AND identified IS NULL)::INT AS date_parse_errors
FROM kept_contacts k
