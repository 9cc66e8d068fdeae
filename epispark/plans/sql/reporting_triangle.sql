WITH cells AS (
    SELECT disease_name, date_trunc('week', reported)::DATE AS week_start,
        greatest((date_trunc('week', received_at)::DATE - date_trunc('week', reported)::DATE) // 7, 0)::INT
            AS delay_weeks,
        count(*) AS case_count
    FROM first_arrivals
    WHERE disease_name IS NOT NULL AND reported IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(case_count) OVER (PARTITION BY disease_name, week_start ORDER BY delay_weeks)::BIGINT AS known_so_far,
    100 * known_so_far / sum(case_count) OVER (PARTITION BY disease_name, week_start) AS pct_known
FROM cells
