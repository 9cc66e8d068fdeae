WITH areas AS (
    SELECT region, jurisdiction_id, sum(population_2022)::BIGINT AS population
    FROM jurisdictions
    GROUP BY ROLLUP (region, jurisdiction_id)
),
counted AS (
    SELECT ['jurisdiction', 'region', 'national'][1 + grouping(region) + grouping(jurisdiction_id)] AS area_level,
        region, jurisdiction_id, report_year, disease_name,
        count(*) AS case_count,
        count(*) FILTER (died = 'Y') AS death_count
    FROM dated_cases JOIN jurisdictions USING (jurisdiction_id)
    WHERE disease_name IS NOT NULL
    GROUP BY report_year, disease_name, ROLLUP (region, jurisdiction_id)
)
SELECT c.*, population, 100000 * case_count / nullif(population, 0) AS incidence_per_100k
FROM counted c JOIN areas a
    ON c.region IS NOT DISTINCT FROM a.region AND c.jurisdiction_id IS NOT DISTINCT FROM a.jurisdiction_id
