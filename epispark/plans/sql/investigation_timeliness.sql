SELECT disease_name, jurisdiction_id,
    count(*) AS total_cases,
    round((avg(days_to_close))::DECIMAL(30, 10), 1)::DOUBLE AS avg_days_to_close,
    count(*) FILTER (days_to_close <= 7) AS closed_7d,
    count(*) FILTER (days_to_close <= 21) AS closed_21d,
    total_cases - closed_21d AS exceeded_21d,
    round((100 * closed_21d / total_cases)::DECIMAL(30, 10), 1)::DOUBLE AS pct_meeting_target
FROM kept_cases
WHERE investigation_status IN ('Complete', 'Closed') AND days_to_close IS NOT NULL
GROUP BY disease_name, jurisdiction_id
