SELECT received_at::DATE AS received_day, data_source,
    count(*) AS records,
    count(*) FILTER (onset_date IS NULL) AS missing_onset,
    count(*) FILTER (report_date IS NOT NULL AND reported IS NULL) AS bad_report_date,
    count(*) FILTER (icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y') AS icu_without_hosp,
    count(*) FILTER (received_at::DATE - reported > 21) AS late_records,
    CASE
        WHEN 10000 * missing_onset >= 2005 * records THEN 'ALERT'
        WHEN 10000 * missing_onset >= 1005 * records THEN 'WARNING'
        ELSE 'OK'
    END AS onset_status
FROM raw_cases
GROUP BY received_day, data_source
