SELECT month_start, region, warehouse_name, category, count(*) AS facts,
    sum(revenue)::DECIMAL(22, 2) AS revenue, sum(co2_kg)::DECIMAL(20, 4) AS co2_kg
FROM star GROUP BY ALL
