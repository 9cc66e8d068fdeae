-- The stages of the input tables that the other statements build on.
raw_cases AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN report_date SIMILAR TO '\d{4}-\d\d-\d\d' AND report_date >= '0001'
            THEN try_cast(report_date AS DATE) END AS reported,
        CASE WHEN onset_date SIMILAR TO '\d{4}-\d\d-\d\d' AND onset_date >= '0001'
            THEN try_cast(onset_date AS DATE) END AS onset,
        CASE WHEN close_date SIMILAR TO '\d{4}-\d\d-\d\d' AND close_date >= '0001'
            THEN try_cast(close_date AS DATE) END AS closed
    FROM cases
),
raw_labs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN collection_date SIMILAR TO '\d{4}-\d\d-\d\d' AND collection_date >= '0001'
            THEN try_cast(collection_date AS DATE) END AS collected,
        CASE WHEN result_date SIMILAR TO '\d{4}-\d\d-\d\d' AND result_date >= '0001'
            THEN try_cast(result_date AS DATE) END AS resulted
    FROM lab_results
),
raw_contacts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN contact_date SIMILAR TO '\d{4}-\d\d-\d\d' AND contact_date >= '0001'
            THEN try_cast(contact_date AS DATE) END AS identified
    FROM contacts
),
kept_cases AS (FROM raw_cases QUALIFY row_no = min(row_no) OVER (PARTITION BY case_id)),
kept_labs AS (FROM raw_labs QUALIFY row_no = min(row_no) OVER (PARTITION BY lab_id)),
kept_contacts AS (FROM raw_contacts QUALIFY row_no = min(row_no) OVER (PARTITION BY contact_id)),
first_arrivals AS (
    FROM raw_cases QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at, row_no) = 1
),
tidy_cases AS (
    SELECT * REPLACE (
            reported AS report_date,
            onset AS onset_date,
            closed AS close_date,
            if(sex NOT IN ('M', 'F', 'U'), 'U', sex) AS sex,
            if(hospitalized NOT IN ('Y', 'N', 'U'), 'U', hospitalized) AS hospitalized,
            if(icu_admission NOT IN ('Y', 'N', 'U'), 'U', icu_admission) AS icu_admission,
            if(died NOT IN ('Y', 'N', 'U'), 'U', died) AS died,
            coalesce(age_group, CASE
                WHEN trunc(age_years) <= 4 THEN '0-4'
                WHEN trunc(age_years) <= 17 THEN '5-17'
                WHEN trunc(age_years) <= 49 THEN '18-49'
                WHEN trunc(age_years) <= 64 THEN '50-64'
                WHEN trunc(age_years) > 64 THEN '65+'
            END) AS age_group
        ),
        isoyear(reported)::INT AS epi_year,
        week(reported)::INT AS epi_week_num,
        printf('%04d-W%02d', isoyear(reported), week(reported)) AS epi_week_label,
        year(reported)::INT AS report_year,
        date_trunc('week', reported)::DATE AS week_start
    FROM kept_cases
),
dated_cases AS (FROM tidy_cases WHERE reported IS NOT NULL),
local_weeks AS (
    SELECT jurisdiction_id, disease_name, week_start, count(*) AS case_count
    FROM dated_cases
    WHERE jurisdiction_id IS NOT NULL AND disease_name IS NOT NULL
    GROUP BY ALL
),
local_series AS (
    SELECT jurisdiction_id, disease_name, week_start, coalesce(case_count, 0) AS case_count
    FROM (
        SELECT jurisdiction_id, disease_name, unnest(
            (SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM local_weeks)
        )::DATE AS week_start
        FROM (SELECT DISTINCT jurisdiction_id, disease_name FROM local_weeks)
    )
    LEFT JOIN local_weeks USING (jurisdiction_id, disease_name, week_start)
),
used_links AS (
    SELECT DISTINCT source_case_id, linked_case_id FROM case_links WHERE source_case_id != linked_case_id
),
onset_gaps AS (
    SELECT s.disease_name, CASE WHEN s.disease_name = l.disease_name THEN (l.onset - s.onset)::INT END AS gap
    FROM used_links
    LEFT JOIN kept_cases s ON s.case_id = source_case_id
    LEFT JOIN kept_cases l ON l.case_id = linked_case_id
),
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields,
        coalesce(
            len(fields) = 22 AND list_bool_and(
                [fields[i] IS NULL OR regexp_full_match(fields[i], '-?[0-9]+(\.[0-9]+)?') FOR i IN [8, 18, 22]]
            ),
            false
        ) AS sound
    FROM case_file_lines
),
cleaned_nulls AS (
    UNPIVOT (
        SELECT count(*) AS total, count(*) - count(COLUMNS(
            * EXCLUDE (row_no, received_at, reported, onset, closed, report_year, week_start)
        )) AS "\0"
        FROM tidy_cases
    ) ON COLUMNS(* EXCLUDE (total)) INTO NAME field VALUE missing
)
