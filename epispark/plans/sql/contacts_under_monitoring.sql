WITH used AS (
    SELECT jurisdiction_id, identified,
        least(ceil(days_monitored), max(identified) OVER () - identified + 1)::INT AS length
    FROM kept_contacts JOIN kept_cases USING (case_id)
    WHERE identified IS NOT NULL AND days_monitored > 0
),
days AS (SELECT *, identified + unnest(range(length))::INT AS monitoring_date FROM used)
SELECT jurisdiction_id, monitoring_date,
    count(*) AS contacts_monitored,
    count(*) FILTER (identified = monitoring_date) AS contacts_started
FROM days
GROUP BY ALL
