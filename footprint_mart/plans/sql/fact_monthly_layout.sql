SELECT month_start, count(*) AS facts, min(fact_id) AS min_fact_id, max(fact_id) AS max_fact_id,
    sum(units_sold)::BIGINT AS units_sold, sum(revenue)::DECIMAL(22, 2) AS revenue,
    sum(co2_kg)::DECIMAL(20, 4) AS co2_kg, sum(energy_kwh)::DECIMAL(20, 4) AS energy_kwh,
    sum(waste_kg)::DECIMAL(20, 4) AS waste_kg
FROM fact_daily LEFT JOIN dates USING (date_id) GROUP BY month_start
