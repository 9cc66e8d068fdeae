SELECT DISTINCT case_id, count(*) OVER (PARTITION BY case_id) AS row_count
FROM cases
QUALIFY row_count > 1
