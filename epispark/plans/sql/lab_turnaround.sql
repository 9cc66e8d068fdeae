WITH labs AS (
    SELECT lab_name, test_type, count(*) AS tests, count(*) FILTER (resulted >= collected) AS timed_tests,
        list_sort(list((resulted - collected)::INT) FILTER (resulted >= collected)) AS v
    FROM kept_labs
    GROUP BY ALL
)
SELECT * EXCLUDE (v), list_avg(v) AS mean_days, v[(timed_tests + 1) // 2] AS median_days,
    v[(9 * timed_tests + 9) // 10] AS p90_days, list_max(v) AS max_days
FROM labs
