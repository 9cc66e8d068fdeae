SELECT case_id, row_no, disease_name, jurisdiction_id, case_status, report_date, epi_year, received_at
FROM tidy_cases
