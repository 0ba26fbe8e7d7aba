SELECT region, year, month, sum(co2_kg)::DECIMAL(20, 4) AS co2_kg FROM star GROUP BY ALL
