SELECT disease_name, date_trunc('week', collected)::DATE AS week_start,
    count(*) AS tests,
    count(DISTINCT case_id) AS cases_tested,
    count(*) FILTER (result = 'Positive') AS positive_tests,
    count(*) FILTER (result = 'Negative') AS negative_tests,
    100 * positive_tests / nullif(positive_tests + negative_tests, 0) AS positivity_pct
FROM kept_labs JOIN kept_cases USING (case_id)
WHERE collected IS NOT NULL
GROUP BY disease_name, week_start
