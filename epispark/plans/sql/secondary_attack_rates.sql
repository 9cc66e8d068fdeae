SELECT disease_name,
    count(*) AS total_contacts,
    count(*) FILTER (became_case = 'Y') AS became_cases,
    round((100 * became_cases / total_contacts)::DECIMAL(30, 10), 1)::DOUBLE AS secondary_attack_rate,
    count(*) FILTER (contact_status = 'Lost to Follow-up') AS lost_to_followup,
    round((100 * lost_to_followup / total_contacts)::DECIMAL(30, 10), 1)::DOUBLE AS loss_to_followup_rate
FROM kept_contacts JOIN kept_cases USING (case_id)
GROUP BY disease_name
