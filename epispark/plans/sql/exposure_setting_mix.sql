SELECT exposure_setting,
    count(*) AS contact_count,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 10), 1)::DOUBLE AS pct_of_total,
    count(*) FILTER (became_case = 'Y') AS became_cases,
    round((100 * became_cases / contact_count)::DECIMAL(30, 10), 1)::DOUBLE AS attack_rate
FROM kept_contacts
WHERE exposure_setting IS NOT NULL
GROUP BY exposure_setting
