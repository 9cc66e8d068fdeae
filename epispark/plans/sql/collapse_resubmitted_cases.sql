SELECT base_id, row_no AS kept_row_no, case_id AS kept_case_id, disease_name, report_date, jurisdiction_id,
    count(*) OVER same_case AS n_rows,
    count(DISTINCT case_id) OVER same_case AS n_ids
FROM (SELECT *, regexp_replace(trim(case_id, ' '), '(-DUP)+$', '') AS base_id FROM cases)
WINDOW same_case AS (PARTITION BY base_id)
QUALIFY row_no = min(row_no) OVER same_case
