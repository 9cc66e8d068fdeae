SELECT disease_name, isoyear(reported)::INT AS epi_year, week(reported)::INT AS epi_week_num,
    count(*) AS case_count,
    count(*) FILTER (case_status = 'Confirmed') AS confirmed_cases,
    count(*) FILTER (hospitalized = 'Y') AS hospitalized_count,
    count(*) FILTER (died = 'Y') AS death_count
FROM first_arrivals
WHERE disease_name IS NOT NULL AND reported IS NOT NULL
GROUP BY ALL
