SELECT jurisdiction_id,
    count(*) AS total_records,
    round((avg(completeness_score))::DECIMAL(30, 10), 1)::DOUBLE AS avg_completeness_score,
    round((100 * avg((onset_date IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_onset,
    round((100 * avg((race_ethnicity IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_race,
    CASE
        WHEN avg(completeness_score) >= 95 THEN 'GREEN'
        WHEN avg(completeness_score) >= 85 THEN 'YELLOW'
        ELSE 'RED'
    END AS completeness_status
FROM cases
GROUP BY ALL
