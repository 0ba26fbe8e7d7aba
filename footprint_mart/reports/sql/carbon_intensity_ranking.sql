WITH quarters AS (
    SELECT location_id, date_trunc('quarter', full_date)::DATE AS quarter_start, region,
        sum(revenue)::DECIMAL(22, 2) AS revenue, coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg,
        if(sum(units_sold) > 0, coalesce(sum(energy_kwh), 0) / sum(units_sold), NULL) AS kwh_per_unit,
        if(sum(units_sold) > 0, coalesce(sum(waste_kg), 0) / sum(units_sold), NULL) AS waste_per_unit
    FROM fact_daily JOIN dim_date USING (date_id) JOIN dim_location USING (location_id) GROUP BY ALL
)
SELECT location_id, quarter_start, region, revenue, co2_kg,
    (co2_kg * 10000)::HUGEINT / (revenue * 10000)::HUGEINT AS co2_per_revenue,
    kwh_per_unit, waste_per_unit,
    (rank() OVER (PARTITION BY region, quarter_start ORDER BY co2_per_revenue DESC))::INT AS intensity_rank
FROM quarters WHERE revenue > 0
