WITH known AS (
    SELECT disease_name,
        (DATE '2024-12-23' - date_trunc('week', reported)::DATE) // 7 AS age,
        greatest((date_trunc('week', received_at)::DATE - date_trunc('week', reported)::DATE) // 7, 0) AS delay,
        unnest(range(8))::INT AS k
    FROM first_arrivals
    WHERE received_at < '2024-12-30' AND reported < '2024-12-30' AND disease_name IS NOT NULL
),
factors AS (
    SELECT disease_name, k, count(*) FILTER (age = k) AS known_count,
        coalesce(
            count(*) FILTER (age > k AND delay <= k + 1) / nullif(count(*) FILTER (age > k AND delay <= k), 0), 1
        ) AS factor
    FROM known
    GROUP BY ALL
)
SELECT disease_name, DATE '2024-12-23' - 7 * k AS week_start, known_count,
    known_count * product(factor) OVER (PARTITION BY disease_name ORDER BY k DESC) AS nowcast_count
FROM factors
