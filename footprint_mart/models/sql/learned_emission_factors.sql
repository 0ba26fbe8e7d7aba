WITH reports AS (
    SELECT category, co2_kg / waste_kg AS ratio, waste_kg::DECIMAL(28, 9) AS weight
    FROM waste WHERE category IS NOT NULL AND waste_kg > 0 AND co2_kg IS NOT NULL
), running AS (
    SELECT *, 2 * sum(weight) OVER (PARTITION BY category ORDER BY ratio)
        >= sum(weight) OVER (PARTITION BY category) AS past_half
    FROM reports
)
SELECT category, count(*) AS row_count, min(ratio) FILTER (past_half) AS fitted_factor,
    factor AS listed_factor, fitted_factor / nullif(factor, 0) AS factor_ratio
FROM running LEFT JOIN emission_factors USING (category) GROUP BY category, factor
