SELECT (SELECT count(*) FROM cases) AS raw_cases,
    count(*) AS kept_cases,
    (SELECT count(*) FROM kept_labs) AS kept_labs,
    (SELECT count(*) FROM kept_contacts) AS kept_contacts,
    count(*) AS analytical_rows,
    count(DISTINCT epi_week_label) FILTER (disease_name IS NOT NULL) AS weeks_covered,
    count(DISTINCT disease_name) AS diseases_tracked,
    count(DISTINCT jurisdiction_id) AS jurisdictions_covered
FROM tidy_cases
