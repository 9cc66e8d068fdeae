SELECT case_id, count(*) AS row_count
FROM lab_results ANTI JOIN cases USING (case_id)
GROUP BY ALL
