SELECT row_no, case_id, hospitalized, icu_admission, hospitalized IS NULL OR hospitalized = 'N' AS narrow_rule
FROM cases
WHERE icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y'
