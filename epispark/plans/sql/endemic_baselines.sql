WITH RECURSIVE passes AS (
    SELECT jurisdiction_id, disease_name, count(*)::INT AS weeks_total, 0 AS pass, list(case_count) AS kept
    FROM local_series
    GROUP BY ALL
    UNION ALL
    SELECT jurisdiction_id, disease_name, weeks_total, pass + 1, [n FOR n IN kept IF n <= cut]
    FROM (SELECT *, round(list_avg(kept) + 3 * greatest(list_stddev_samp(kept), 1), 9) AS cut FROM passes)
    WHERE list_max(kept) > cut
)
SELECT jurisdiction_id, disease_name, weeks_total, len(kept)::INT AS weeks_kept, pass AS rounds,
    list_avg(kept) AS baseline_mean, greatest(list_stddev_samp(kept), 1) AS baseline_spread
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY jurisdiction_id, disease_name)
