SELECT jurisdiction_id, disease_name,
    count(DISTINCT case_id) AS total_cases_traced,
    count(*) AS total_contacts,
    count(*) FILTER (contact_status = 'Completed') AS contacts_completed,
    count(*) FILTER (contact_status = 'Lost to Follow-up') AS contacts_ltf,
    count(*) FILTER (became_case = 'Y') AS contacts_became_cases,
    round((100 * contacts_completed / total_contacts)::DECIMAL(30, 10), 1)::DOUBLE AS pct_contacts_completed,
    round((100 * contacts_became_cases / total_contacts)::DECIMAL(30, 10), 1)::DOUBLE AS secondary_attack_rate,
    round((100 * contacts_ltf / total_contacts)::DECIMAL(30, 10), 1)::DOUBLE AS loss_to_followup_rate
FROM kept_contacts JOIN kept_cases USING (case_id)
WHERE jurisdiction_id IS NOT NULL AND disease_name IS NOT NULL
GROUP BY jurisdiction_id, disease_name
