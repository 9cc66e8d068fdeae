SELECT count(*) AS total_records,
    round((100 * avg((report_date IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_report_date,
    round((100 * avg((onset_date IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_onset_date,
    round((100 * avg((age_years IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_age,
    round((100 * avg((sex IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_sex,
    round((100 * avg((race_ethnicity IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_race,
    round((100 * avg((hospitalized IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_hosp,
    round((100 * avg((died IS NULL)::INT))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_died
FROM cases
