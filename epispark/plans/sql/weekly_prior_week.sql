SELECT disease_name, epi_week_label,
    count(*) AS case_count,
    count(*) FILTER (hospitalized = 'Y') AS hosp_count,
    count(*) FILTER (died = 'Y') AS death_count,
    round((100 * death_count / case_count)::DECIMAL(30, 10), 1)::DOUBLE AS cfr,
    lag(count(*)) OVER (PARTITION BY disease_name ORDER BY epi_week_label) AS prior_week_count,
    case_count - coalesce(prior_week_count, 0) AS wow_change
FROM dated_cases
GROUP BY disease_name, epi_week_label
