SELECT disease_name,
    count(*) AS reported_cases,
    count(reported) AS total_cases,
    count(reported) FILTER (hospitalized = 'Y') AS hospitalizations,
    count(reported) FILTER (died = 'Y') AS deaths
FROM kept_cases
WHERE disease_name IS NOT NULL
GROUP BY ALL
