WITH marked AS (
    SELECT *,
        row_number() OVER reports = 1
        OR case_status IS DISTINCT FROM lag(case_status) OVER reports
        OR investigation_status IS DISTINCT FROM lag(investigation_status) OVER reports AS starts
    FROM raw_cases
    WINDOW reports AS (PARTITION BY case_id ORDER BY received_at, row_no)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY case_id ORDER BY received_at, row_no)::INT AS version_no
    FROM marked
)
SELECT case_id, version_no, case_status, investigation_status,
    count(*) AS n_reports,
    min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY case_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current
FROM numbered
GROUP BY case_id, version_no, case_status, investigation_status
