WITH spells AS (
    SELECT jurisdiction_id, closed IS NOT NULL AS ended,
        (coalesce(closed, (SELECT max(reported) FROM dated_cases)) - reported)::INT AS lasted
    FROM dated_cases
    WHERE closed >= reported OR (closed IS NULL AND investigation_status IN ('Open', 'In Progress'))
),
closings AS (
    SELECT DISTINCT jurisdiction_id, lasted AS days,
        count(*) OVER (PARTITION BY jurisdiction_id ORDER BY lasted DESC) AS at_risk,
        count(*) FILTER (ended) OVER (PARTITION BY jurisdiction_id, lasted) AS closed
    FROM spells
    QUALIFY ended
)
SELECT *, 100 * product(1 - closed / at_risk) OVER (PARTITION BY jurisdiction_id ORDER BY days) AS pct_still_open
FROM closings
