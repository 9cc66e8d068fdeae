SELECT investigation_status, count(*) AS frequency, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM kept_cases
WHERE days_to_close IS NOT NULL AND investigation_status IS NOT NULL
GROUP BY investigation_status
