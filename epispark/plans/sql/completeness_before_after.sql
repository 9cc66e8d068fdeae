WITH raw_nulls AS (
    UNPIVOT (SELECT count(*) AS total, count(*) - count(COLUMNS(*)) AS "\0" FROM cases)
    ON COLUMNS(* EXCLUDE (total)) INTO NAME field VALUE missing
)
SELECT field, b.missing AS missing_before, a.missing AS missing_after,
    round((100 * b.missing / nullif(b.total, 0))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_before,
    round((100 * a.missing / nullif(a.total, 0))::DECIMAL(30, 10), 1)::DOUBLE AS pct_missing_after,
    round(pct_missing_after - pct_missing_before, 1) AS pct_change
FROM cleaned_nulls a LEFT JOIN raw_nulls b USING (field)
