SELECT jurisdiction_id,
    lag(received_at) OVER (PARTITION BY jurisdiction_id ORDER BY received_at) AS silent_from,
    received_at AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM raw_cases
WHERE jurisdiction_id IS NOT NULL
QUALIFY silent_hours > 72
