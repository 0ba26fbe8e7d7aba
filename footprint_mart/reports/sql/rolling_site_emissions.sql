WITH days AS (
    SELECT location_id, full_date, coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg
    FROM fact_daily JOIN dim_date USING (date_id) WHERE location_id IS NOT NULL GROUP BY ALL
)
SELECT now.location_id, now.full_date, now.co2_kg,
    (sum(past.co2_kg) FILTER (now.full_date - past.full_date < 7))::DECIMAL(20, 4) AS co2_7d_kg,
    (sum(past.co2_kg) FILTER (now.full_date - past.full_date < 28))::DECIMAL(20, 4) AS co2_28d_kg,
    (sum(past.co2_kg) FILTER (year(now.full_date) = year(past.full_date)))::DECIMAL(20, 4) AS co2_ytd_kg
FROM days now JOIN days past ON past.location_id = now.location_id AND past.full_date <= now.full_date
GROUP BY ALL
