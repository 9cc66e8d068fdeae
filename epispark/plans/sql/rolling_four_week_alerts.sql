WITH calendar AS (
    SELECT disease_name,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated_cases
    WHERE disease_name IS NOT NULL
    GROUP BY disease_name
),
weeks AS (
    SELECT disease_name, week_start, count(case_id) AS case_count
    FROM calendar LEFT JOIN dated_cases USING (disease_name, week_start)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN count(*) OVER recent = 4 THEN avg(case_count) OVER recent END AS rolling_mean,
    CASE WHEN count(*) OVER recent = 4 THEN stddev_samp(case_count) OVER recent END AS rolling_sd,
    rolling_mean + 2 * rolling_sd AS threshold,
    coalesce(case_count > round(threshold, 9), false) AS is_alert
FROM weeks
WINDOW recent AS (PARTITION BY disease_name ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
