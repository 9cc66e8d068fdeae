WITH yearly AS (SELECT jurisdiction_id, report_year, count(*) AS case_count FROM dated_cases GROUP BY ALL),
rated AS (
    SELECT *, 100000 * case_count / nullif(population_2022, 0) AS rate
    FROM yearly JOIN jurisdictions USING (jurisdiction_id)
)
SELECT jurisdiction_id, jurisdiction_name, region, population_2022, report_year, case_count,
    round(rate::DECIMAL(30, 10), 1)::DOUBLE AS incidence_per_100k,
    rank() OVER (PARTITION BY report_year ORDER BY rate DESC NULLS LAST)::INT AS incidence_rank
FROM rated
