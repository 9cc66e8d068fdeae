WITH diseases AS (
    SELECT disease_name, count(*) AS pairs, count(*) FILTER (gap < 0) AS negative_pairs, list_sort(list(gap)) AS v
    FROM onset_gaps
    WHERE gap IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (v), v[(pairs + 3) // 4] AS p25_days, v[(pairs + 1) // 2] AS median_days,
    v[(3 * pairs + 3) // 4] AS p75_days
FROM diseases
