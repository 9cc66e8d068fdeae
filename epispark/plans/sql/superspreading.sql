WITH traced AS (
    SELECT disease_name, case_id, count(*) FILTER (became_case = 'Y') AS n
    FROM kept_cases JOIN kept_contacts USING (case_id)
    GROUP BY ALL
),
scoped AS (
    SELECT *, 'all' AS scope FROM traced
    UNION ALL
    SELECT *, 'without_largest' FROM traced QUALIFY row_number() OVER (PARTITION BY disease_name ORDER BY n DESC) > 1
),
ranked AS (
    SELECT *, 0.8::DOUBLE * sum(n) OVER disease - (sum(n) OVER (disease ORDER BY n DESC, case_id) - n) AS remaining
    FROM scoped
    WINDOW disease AS (PARTITION BY disease_name, scope)
)
SELECT disease_name, scope,
    count(*) AS traced_cases,
    avg(n) AS mean_secondary_cases,
    CASE WHEN round(var_pop(n) - avg(n), 12) > 0 THEN avg(n) ** 2 / (var_pop(n) - avg(n)) END AS dispersion,
    100 * avg((n = 0)::INT) AS pct_without_spread,
    100 * sum(least(greatest(remaining / n, 0), 1)) FILTER (n > 0) / count(*) AS pct_top_spreaders,
    100 * max(n) / nullif(sum(n), 0) AS pct_from_largest
FROM ranked
GROUP BY disease_name, scope
