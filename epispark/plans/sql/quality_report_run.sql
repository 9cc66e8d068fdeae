SELECT if(grouping(jurisdiction_id) = 1, 'all', 'jurisdiction') AS scope, jurisdiction_id,
    count(completeness_score) AS n,
    count(*) FILTER (completeness_score IS NULL) AS n_missing,
    avg(completeness_score) AS mean_score,
    median(completeness_score) AS median_score,
    min(completeness_score) AS min_score,
    max(completeness_score) AS max_score
FROM kept_cases
GROUP BY ROLLUP (jurisdiction_id)
HAVING grouping(jurisdiction_id) = 1 OR jurisdiction_id IS NOT NULL
