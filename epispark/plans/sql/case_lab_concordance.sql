WITH judged AS (
    SELECT disease_name, case_status, CASE
        WHEN case_id IN (SELECT case_id FROM kept_labs WHERE result = 'Positive') THEN 'positive'
        WHEN case_id IN (SELECT case_id FROM kept_labs WHERE result = 'Negative') THEN 'negative'
        WHEN case_id IN (SELECT case_id FROM kept_labs) THEN 'inconclusive'
        ELSE 'untested'
    END AS lab_evidence
    FROM kept_cases
)
SELECT *, count(*) AS case_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY disease_name, case_status) AS pct_of_status
FROM judged
GROUP BY disease_name, case_status, lab_evidence
