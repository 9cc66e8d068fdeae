WITH senders AS (
    SELECT jurisdiction_id, data_source,
        count(*) AS total_cases,
        count(*) FILTER (icu_admission = 'Y' AND hospitalized IS DISTINCT FROM 'Y') AS ICU_WITHOUT_HOSP,
        count(*) FILTER (died = 'Y' AND hospitalized = 'N') AS DIED_NOT_HOSP,
        count(*) FILTER (days_to_close < 0) AS NEGATIVE_DAYS_TO_CLOSE,
        count(*) FILTER (age_years > 120) AS IMPLAUSIBLE_AGE
    FROM kept_cases
    GROUP BY ALL
)
SELECT jurisdiction_id, data_source, flag, flagged_cases, total_cases,
    100 * flagged_cases / total_cases AS pct_flagged
FROM senders UNPIVOT (
    flagged_cases FOR flag IN (ICU_WITHOUT_HOSP, DIED_NOT_HOSP, NEGATIVE_DAYS_TO_CLOSE, IMPLAUSIBLE_AGE)
)
WHERE flagged_cases > 0
