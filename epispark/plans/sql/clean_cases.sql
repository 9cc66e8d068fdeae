SELECT t.* EXCLUDE (
        row_no, received_at, reported, onset, closed, epi_year, epi_week_num, epi_week_label, report_year,
        week_start
    ),
    ((k.report_date IS NOT NULL AND k.reported IS NULL) OR (k.onset_date IS NOT NULL AND k.onset IS NULL)
        OR (k.close_date IS NOT NULL AND k.closed IS NULL))::INT AS date_parse_errors,
    epi_year, epi_week_num, epi_week_label,
    concat_ws('|',
        CASE WHEN t.icu_admission = 'Y' AND t.hospitalized IS DISTINCT FROM 'Y' THEN 'ICU_WITHOUT_HOSP' END,
        CASE WHEN t.died = 'Y' AND t.hospitalized = 'N' THEN 'DIED_NOT_HOSP' END,
        CASE WHEN t.days_to_close < 0 THEN 'NEGATIVE_DAYS_TO_CLOSE' END,
        CASE WHEN t.age_years > 120 THEN 'IMPLAUSIBLE_AGE' END
    ) AS dq_flags
FROM tidy_cases t JOIN kept_cases k ON t.case_id = k.case_id
