SELECT s.disease_name, s.jurisdiction_id AS source_jurisdiction, l.jurisdiction_id AS linked_jurisdiction,
    count(*) AS infections,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY s.disease_name, s.jurisdiction_id) AS pct_of_source
FROM used_links
JOIN kept_cases s ON s.case_id = source_case_id
JOIN kept_cases l ON l.case_id = linked_case_id
WHERE s.jurisdiction_id IS NOT NULL AND l.jurisdiction_id IS NOT NULL
GROUP BY s.disease_name, s.jurisdiction_id, l.jurisdiction_id
