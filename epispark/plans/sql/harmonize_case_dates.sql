WITH parsed AS (
    SELECT *, [
        CASE WHEN year(d) >= 1 THEN d::DATE END FOR d IN [
            CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?') THEN try_strptime(t, '%Y-%m-%d')
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(t, '\d{4}/\d\d/\d\d') THEN try_strptime(t, '%Y/%m/%d')
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
                WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
            END FOR t IN [trim(report_date, ' '), trim(onset_date, ' '), trim(close_date, ' ')]
        ]
    ] AS read_days
    FROM raw_cases
)
SELECT row_no, case_id, read_days[1] AS report_date, read_days[2] AS onset_date, read_days[3] AS close_date,
    (list_count(read_days) - list_count([reported, onset, closed]))::INT AS n_recovered,
    (list_count([p.report_date, p.onset_date, p.close_date]) - list_count(read_days))::INT AS n_unreadable
FROM parsed p
