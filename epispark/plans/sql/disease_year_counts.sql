SELECT disease_name, report_year,
    count(*) AS case_count,
    count(*) FILTER (c.hospitalized = 'Y') AS hospitalized,
    count(*) FILTER (died = 'Y') AS deaths,
    round((100 * deaths / case_count)::DECIMAL(30, 10), 1)::DOUBLE AS case_fatality_rate,
    round((avg(if(case_status = 'Confirmed', 100, 0)))::DECIMAL(30, 10), 1)::DOUBLE AS pct_confirmed
FROM dated_cases c
GROUP BY disease_name, report_year
