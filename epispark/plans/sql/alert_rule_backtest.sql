WITH counted AS (
    SELECT disease_name, jurisdiction_id, week_start, count(*) AS n,
        count(*) FILTER (outbreak_associated = 'Y') AS flagged
    FROM dated_cases
    WHERE disease_name IS NOT NULL AND jurisdiction_id IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT disease_name, jurisdiction_id, sum(n) AS total,
        unnest(generate_series(
            DATE '2023-01-02' - 156 * 7, greatest(max(week_start), DATE '2023-01-02'), INTERVAL 7 DAY
        ))::DATE AS week_start
    FROM counted
    GROUP BY disease_name, jurisdiction_id
),
judged AS (
    SELECT disease_name, jurisdiction_id, week_start, coalesce(n, 0) AS cases,
        coalesce(flagged >= 5 AND flagged * (SELECT count(DISTINCT week_start) FROM counted) >= 3 * total, false)
            AS in_outbreak,
        list(coalesce(n, 0)) OVER (
            PARTITION BY disease_name, jurisdiction_id ORDER BY week_start ROWS BETWEEN 156 PRECEDING AND 1 PRECEDING
        ) AS past
    FROM calendar LEFT JOIN counted USING (disease_name, jurisdiction_id, week_start)
    QUALIFY week_start >= DATE '2023-01-02'
),
baselines AS (
    SELECT * EXCLUDE (past),
        count(*) FILTER (NOT in_outbreak) OVER (PARTITION BY disease_name, jurisdiction_id ORDER BY week_start) AS run,
        unnest(['rolling', 'prior_years', 'range']) AS rule,
        unnest([past[-4:], [past[-52], past[-104], past[-156]], [past[-52], past[-104], past[-156], cases]]) AS baseline
    FROM judged
),
verdicts AS (
    SELECT *, cases > 1e-9 + list_avg(baseline)
        + k * if(rule = 'range', (list_max(baseline) - list_min(baseline)) / 4, list_stddev_samp(baseline)) AS alert
    FROM baselines, (VALUES (2), (3)) AS deviations(k)
),
runs AS (
    SELECT rule, k, disease_name, in_outbreak, count(*) AS weeks, count(*) FILTER (alert) AS raised,
        (min(week_start) FILTER (alert AND in_outbreak) - min(week_start)) / 7 AS delay
    FROM verdicts
    GROUP BY rule, k, disease_name, jurisdiction_id, in_outbreak, run
)
SELECT rule, k, disease_name,
    sum(raised)::BIGINT AS alerts,
    sum(if(in_outbreak, raised, 0))::BIGINT AS true_alerts,
    sum(if(in_outbreak, weeks, 0))::BIGINT AS outbreak_weeks,
    count(*) FILTER (in_outbreak) AS outbreaks,
    count(delay) AS outbreaks_detected,
    avg(delay) AS mean_delay_weeks
FROM runs
GROUP BY ALL
