WITH reports AS (
    SELECT disease_name, date_trunc('week', reported)::DATE AS week_start, received_at, case_id,
        row_number() OVER (ORDER BY received_at, row_no) AS arrival
    FROM first_arrivals
    WHERE disease_name IS NOT NULL AND reported IS NOT NULL
),
lookbacks AS (SELECT *, week_start - 7 * unnest([0, 1, 2, 3, 4]) AS counted_week FROM reports),
tested AS (
    SELECT r.disease_name, r.week_start, r.received_at AS alert_time, r.case_id AS trigger_case_id, r.arrival,
        count(*) FILTER (known.week_start = r.week_start) AS count_at_alert,
        count(*) FILTER (known.week_start < r.week_start) / 4 AS baseline_mean
    FROM lookbacks r JOIN reports known
        ON known.disease_name = r.disease_name AND known.week_start = counted_week AND known.arrival <= r.arrival
    GROUP BY ALL
)
SELECT * EXCLUDE (arrival)
FROM tested
WHERE count_at_alert >= 5 AND count_at_alert > 2 * baseline_mean
QUALIFY arrival = min(arrival) OVER (PARTITION BY disease_name, week_start)
