-- forecast_kg is left out: it is tested by its error on the held-out days.
WITH days AS (
    SELECT location_id, full_date, coalesce(sum(co2_kg), 0) AS co2_kg, max(full_date) OVER () AS last_day
    FROM fact_daily JOIN dim_date USING (date_id) WHERE location_id IS NOT NULL
    GROUP BY location_id, full_date
), tested AS (
    SELECT location_id, last_day - unnest(range(28))::INT AS full_date, sum(co2_kg) / 28 AS baseline_kg
    FROM days WHERE last_day - days.full_date BETWEEN 28 AND 55 GROUP BY location_id, last_day
)
SELECT location_id, full_date, coalesce(co2_kg, 0)::DECIMAL(20, 4) AS actual_kg, baseline_kg
FROM tested LEFT JOIN days USING (location_id, full_date)
