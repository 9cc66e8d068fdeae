SELECT row_no, case_id, sex, hospitalized, icu_admission, died, case_status
FROM cases
WHERE false IN (
        sex IN ('M', 'F', 'U'), hospitalized IN ('Y', 'N', 'U'), icu_admission IN ('Y', 'N', 'U'),
        died IN ('Y', 'N', 'U'), case_status IN ('Confirmed', 'Probable', 'Suspect')
    )
