SELECT jurisdiction_id, report_year, disease_name,
    count(*) AS case_count,
    count(*) FILTER (hospitalized = 'Y') AS hospitalized_count,
    count(*) FILTER (died = 'Y') AS death_count,
    count(*) FILTER (case_status = 'Confirmed') AS confirmed_count,
    round((avg(completeness_score))::DECIMAL(30, 10), 1)::DOUBLE AS completeness_mean,
    jurisdiction_name, region, population_2022,
    round((100000 * count(*) / nullif(population_2022, 0))::DECIMAL(30, 10), 2)::DOUBLE AS incidence_per_100k
FROM dated_cases LEFT JOIN jurisdictions USING (jurisdiction_id)
WHERE jurisdiction_id IS NOT NULL AND disease_name IS NOT NULL
GROUP BY jurisdiction_id, report_year, disease_name, jurisdiction_name, region, population_2022
