WITH used AS (
    SELECT *,
        count(*) OVER (PARTITION BY disease_name, jurisdiction_id, reported) AS that_day,
        reported - lag(reported) OVER (PARTITION BY disease_name, jurisdiction_id ORDER BY reported) AS gap
    FROM dated_cases
    WHERE outbreak_associated = 'Y' AND disease_name IS NOT NULL AND jurisdiction_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 14) OVER (PARTITION BY disease_name, jurisdiction_id ORDER BY reported) AS episode
    FROM used
)
SELECT disease_name, jurisdiction_id, min(reported) AS start_date, max(reported) AS end_date,
    count(*) AS case_count,
    count(*) FILTER (hospitalized = 'Y') AS hospitalized_count,
    count(*) FILTER (died = 'Y') AS death_count,
    first(reported ORDER BY that_day DESC, reported) AS peak_date
FROM numbered
GROUP BY disease_name, jurisdiction_id, episode
