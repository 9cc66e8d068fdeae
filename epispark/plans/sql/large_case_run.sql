SELECT report_year AS epi_year, epi_week_num AS epi_week, disease_name,
    count(*) AS case_count,
    count(*) FILTER (hospitalized = 'Y') AS hospitalized_count,
    count(*) FILTER (died = 'Y') AS death_count,
    avg(completeness_score) AS avg_completeness
FROM dated_cases
GROUP BY ALL
