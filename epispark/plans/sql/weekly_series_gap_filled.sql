SELECT jurisdiction_id, disease_name, week_start,
    printf('%04d-W%02d', isoyear(week_start), week(week_start)) AS epi_week_label,
    case_count,
    case_count - lag(case_count) OVER (PARTITION BY jurisdiction_id, disease_name ORDER BY week_start)
        AS wow_change,
    sum(case_count) OVER (
        PARTITION BY jurisdiction_id, disease_name, isoyear(week_start) ORDER BY week_start
    )::BIGINT AS year_to_date
FROM local_series
