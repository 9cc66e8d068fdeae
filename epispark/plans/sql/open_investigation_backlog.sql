WITH days AS (
    SELECT unnest(generate_series(min(reported), max(reported), INTERVAL 1 DAY))::DATE AS week_end
    FROM dated_cases
)
SELECT jurisdiction_id, week_end,
    count(*) AS open_cases,
    count(*) FILTER (week_end - reported > 21) AS overdue_cases
FROM dated_cases JOIN days ON reported <= week_end AND week_end < coalesce(closed, 'infinity')
WHERE isodow(week_end) = 7 AND (closed IS NOT NULL OR investigation_status IN ('Open', 'In Progress'))
GROUP BY ALL
