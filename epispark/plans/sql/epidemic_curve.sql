WITH leaders AS (
    SELECT disease_name, row_number() OVER (ORDER BY count(*) DESC, disease_name)::INT AS disease_rank
    FROM dated_cases
    WHERE disease_name IS NOT NULL
    GROUP BY disease_name
)
SELECT disease_name, disease_rank, epi_year, epi_week_num,
    row_number() OVER (PARTITION BY disease_name ORDER BY epi_year, epi_week_num)::INT - 1 AS week_position,
    count(*) AS case_count
FROM dated_cases JOIN leaders USING (disease_name)
WHERE disease_rank <= 5
GROUP BY disease_name, disease_rank, epi_year, epi_week_num
