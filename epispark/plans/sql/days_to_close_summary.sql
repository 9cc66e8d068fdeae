WITH diseases AS (
    SELECT disease_name, count(*) AS n, list(days_to_close ORDER BY days_to_close) AS v
    FROM kept_cases
    WHERE disease_name IS NOT NULL AND days_to_close IS NOT NULL
    GROUP BY ALL
)
SELECT disease_name, n, list_avg(v) AS mean_days, list_median(v) AS median_days,
    list_stddev_samp(v) AS sd_days,
    (v[(n + 3) // 4] + v[n // 4 + 1]) / 2 AS p25,
    (v[(3 * n + 3) // 4] + v[3 * n // 4 + 1]) / 2 AS p75,
    v[1] AS min_days, v[n] AS max_days
FROM diseases
