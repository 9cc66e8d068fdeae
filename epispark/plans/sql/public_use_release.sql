WITH profiles AS (
    SELECT disease_name, strftime(reported, '%Y-%m') AS report_month, jurisdiction_id, age_group,
        if(sex NOT IN ('M', 'F'), 'U', sex) AS sex, race_ethnicity,
        if(hospitalized NOT IN ('Y', 'N'), 'U', hospitalized) AS hospitalized,
        if(died NOT IN ('Y', 'N'), 'U', died) AS died
    FROM kept_cases
),
after_race AS (
    SELECT * REPLACE (if(count(*) OVER alike < 5, NULL, race_ethnicity) AS race_ethnicity) FROM profiles
    WINDOW alike AS (PARTITION BY disease_name, report_month, jurisdiction_id, age_group, sex, race_ethnicity)
),
after_sex AS (
    SELECT * REPLACE (if(count(*) OVER alike < 5, NULL, sex) AS sex) FROM after_race
    WINDOW alike AS (PARTITION BY disease_name, report_month, jurisdiction_id, age_group, sex, race_ethnicity)
),
after_age AS (
    SELECT * REPLACE (if(count(*) OVER alike < 5, NULL, age_group) AS age_group) FROM after_sex
    WINDOW alike AS (PARTITION BY disease_name, report_month, jurisdiction_id, age_group, sex, race_ethnicity)
),
after_place AS (
    SELECT * REPLACE (if(count(*) OVER alike < 5, NULL, jurisdiction_id) AS jurisdiction_id) FROM after_age
    WINDOW alike AS (PARTITION BY disease_name, report_month, jurisdiction_id, age_group, sex, race_ethnicity)
),
after_month AS (
    SELECT * REPLACE (if(count(*) OVER alike < 5, NULL, report_month) AS report_month) FROM after_place
    WINDOW alike AS (PARTITION BY disease_name, report_month, jurisdiction_id, age_group, sex, race_ethnicity)
)
SELECT row_number() OVER (
        ORDER BY disease_name NULLS FIRST, report_month NULLS FIRST, jurisdiction_id NULLS FIRST,
            age_group NULLS FIRST, sex NULLS FIRST, race_ethnicity NULLS FIRST, hospitalized NULLS FIRST,
            died NULLS FIRST
    ) AS record_no, *
FROM (
    FROM after_month
    WINDOW alike AS (PARTITION BY disease_name, report_month, jurisdiction_id, age_group, sex, race_ethnicity)
    QUALIFY count(*) OVER alike >= 5
)
