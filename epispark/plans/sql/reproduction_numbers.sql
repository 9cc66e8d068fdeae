WITH onsets AS (
    SELECT case_id, disease_name, onset,
        abs(coalesce(reported, received_at::TIMESTAMP::DATE) - onset) <= 365 AS plausible
    FROM kept_cases
    WHERE disease_name IS NOT NULL AND onset IS NOT NULL
),
profiles AS (
    SELECT s.disease_name, (l.onset - s.onset)::INT AS gap,
        count(*) / sum(count(*)) OVER (PARTITION BY s.disease_name) AS weight
    FROM used_links
    JOIN onsets s ON s.case_id = source_case_id
    JOIN onsets l ON l.case_id = linked_case_id AND l.disease_name = s.disease_name
    WHERE s.plausible AND l.plausible AND gap BETWEEN 1 AND 28
    GROUP BY s.disease_name, gap
),
infectious AS (
    SELECT disease_name, date_trunc('week', onset + gap)::DATE AS week_start, sum(weight) AS infectiousness
    FROM onsets JOIN profiles USING (disease_name)
    WHERE plausible
    GROUP BY ALL
),
weeks AS (
    SELECT disease_name, date_trunc('week', onset)::DATE AS week_start,
        count(*) FILTER (plausible) AS onsets, count(*) FILTER (NOT plausible) AS implausible_onsets
    FROM onsets
    GROUP BY ALL
)
SELECT *, onsets / infectiousness AS reproduction_number, sqrt(onsets) / infectiousness AS standard_error
FROM weeks LEFT JOIN infectious USING (disease_name, week_start)
