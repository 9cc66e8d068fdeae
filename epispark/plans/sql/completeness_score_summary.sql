WITH diseases AS (
    SELECT disease_name, count(completeness_score) AS n,
        list(completeness_score ORDER BY completeness_score NULLS LAST) AS v
    FROM kept_cases
    WHERE disease_name IS NOT NULL
    GROUP BY ALL
)
SELECT disease_name, n, list_avg(v) AS mean_score, list_median(v) AS median_score,
    list_stddev_samp(v) AS sd_score, list_min(v) AS min_score,
    (v[(n + 3) // 4] + v[n // 4 + 1]) / 2 AS p25,
    (v[(3 * n + 3) // 4] + v[3 * n // 4 + 1]) / 2 AS p75,
    list_max(v) AS max_score
FROM diseases
