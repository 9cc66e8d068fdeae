SELECT case_id,
    count(*) AS n_contacts,
    count(*) FILTER (became_case = 'Y') AS n_became_case,
    count(*) FILTER (contact_status = 'Lost to Follow-up') AS n_lost_to_followup,
    count(*) FILTER (contact_status = 'Under Monitoring') AS n_under_monitoring
FROM (
    FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY received_at DESC, row_no DESC) = 1
)
WHERE case_id IS NOT NULL
GROUP BY ALL
