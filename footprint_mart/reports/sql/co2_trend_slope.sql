SELECT region, category, count(*) AS days, avg(co2_kg) AS mean_daily_kg,
    if(count(*) > 1, regr_slope(co2_kg, full_date - DATE '2023-01-01'), NULL) AS slope_kg_per_day,
    slope_kg_per_day < -1e-12 AS declining
FROM (SELECT region, category, full_date, coalesce(sum(co2_kg), 0) AS co2_kg FROM star GROUP BY ALL)
GROUP BY region, category
