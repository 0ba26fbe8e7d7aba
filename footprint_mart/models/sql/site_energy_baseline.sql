SELECT warehouse_name, count(*) AS days, regr_intercept(energy_kwh, units) AS idle_kwh,
    regr_slope(energy_kwh, units) AS kwh_per_unit,
    if(count(DISTINCT energy_kwh) > 1, corr(energy_kwh, units) ^ 2, NULL) AS r_squared
FROM readings JOIN (
    SELECT full_date, warehouse_name, coalesce(sum(units_sold), 0) AS units FROM dated_sales GROUP BY ALL
) USING (full_date, warehouse_name)
GROUP BY warehouse_name HAVING count(*) >= 10 AND count(DISTINCT units) > 1
