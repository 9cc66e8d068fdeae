WITH spreaders AS (
    SELECT case_id, disease_name, jurisdiction_id,
        count(*) FILTER (became_case = 'Y') AS secondary_cases,
        count(*) AS total_contacts
    FROM kept_cases JOIN kept_contacts USING (case_id)
    GROUP BY ALL
)
SELECT case_id, disease_name, jurisdiction_id,
    row_number() OVER (
        PARTITION BY disease_name, jurisdiction_id ORDER BY secondary_cases DESC, total_contacts DESC, case_id
    )::INT AS spreader_rank,
    secondary_cases, total_contacts
FROM spreaders
WHERE secondary_cases > 0
QUALIFY spreader_rank <= 10
