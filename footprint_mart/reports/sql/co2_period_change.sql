WITH months AS (
    SELECT location_id, month_start, coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg
    FROM fact_daily JOIN dates USING (date_id) WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT now.*, m.co2_kg AS prior_month_kg, y.co2_kg AS prior_year_kg,
    (now.co2_kg - m.co2_kg) / nullif(m.co2_kg, 0) AS month_change,
    (now.co2_kg - y.co2_kg) / nullif(y.co2_kg, 0) AS year_change
FROM months now
LEFT JOIN months m ON m.location_id = now.location_id AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.location_id = now.location_id AND y.month_start = now.month_start - INTERVAL 1 YEAR
