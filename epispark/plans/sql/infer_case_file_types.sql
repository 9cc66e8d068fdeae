WITH names AS (
    SELECT unnest(range(1, 23))::INT AS column_position, unnest([
        'case_id', 'disease_code', 'disease_name', 'report_date', 'onset_date', 'report_source',
        'jurisdiction_id', 'age_years', 'age_group', 'sex', 'race_ethnicity', 'hospitalized', 'icu_admission',
        'died', 'case_status', 'investigation_status', 'close_date', 'days_to_close', 'imported_flag',
        'outbreak_associated', 'data_source', 'completeness_score'
    ]) AS column_name
),
cells AS (
    SELECT unnest(range(1, 23)) AS place, unnest(fields) AS cell
    FROM split_lines
    WHERE line_no > 1 AND len(fields) = 22 AND fields[1] IS DISTINCT FROM 'case_id'
),
kinds AS (
    SELECT column_position, column_name,
        count(place) - count(cell) AS n_empty,
        count(*) FILTER (regexp_full_match(cell, '-?\d+')) AS n_integer,
        count(*) FILTER (regexp_full_match(cell, '-?\d+\.\d+')) AS n_decimal,
        count(CASE WHEN cell SIMILAR TO '\d{4}-\d\d-\d\d' AND cell >= '0001'
            THEN try_cast(cell AS DATE) END) AS n_date,
        count(cell) AS filled
    FROM names LEFT JOIN cells ON place = column_position
    GROUP BY ALL
)
SELECT * EXCLUDE (filled),
    filled - n_integer - n_decimal - n_date AS n_text,
    CASE filled
        WHEN 0 THEN 'string'
        WHEN n_integer THEN 'bigint'
        WHEN n_integer + n_decimal THEN 'double'
        WHEN n_date THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    n_empty > 0 AS nullable
FROM kinds
