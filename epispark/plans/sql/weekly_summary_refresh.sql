SELECT disease_name, date_trunc('week', reported)::DATE AS week_start,
    count(*) AS case_count,
    count(*) FILTER (case_status = 'Confirmed') AS confirmed_cases,
    count(*) FILTER (hospitalized = 'Y') AS hospitalized_count,
    count(*) FILTER (died = 'Y') AS death_count
FROM (FROM raw_cases QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, row_no DESC) = 1)
WHERE disease_name IS NOT NULL AND reported IS NOT NULL
GROUP BY ALL
