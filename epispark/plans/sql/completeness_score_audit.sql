WITH scored AS (
    SELECT *, 12.5::DOUBLE * list_count([
        disease_code, report_date, onset_date, age_years::VARCHAR, sex, hospitalized, investigation_status,
        close_date
    ]) AS recomputed
    FROM kept_cases
)
SELECT jurisdiction_id, data_source,
    count(*) AS case_count,
    count(*) FILTER (completeness_score IS NULL) AS unscored,
    count(*) FILTER (completeness_score > recomputed) AS overstated,
    count(*) FILTER (completeness_score < recomputed) AS understated,
    avg(completeness_score) AS avg_reported,
    avg(recomputed) AS avg_recomputed
FROM scored
GROUP BY ALL
