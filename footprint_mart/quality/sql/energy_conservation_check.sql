SELECT warehouse_name, date_trunc('month', full_date)::DATE AS month_start,
    count(*) AS metered_days, count(*) FILTER (n = 5) AS balanced_days,
    sum(energy_kwh) AS metered_kwh, sum(energy_kwh * coalesce(n, 0) / 5) AS allocated_kwh,
    allocated_kwh / nullif(metered_kwh, 0) AS allocated_ratio
FROM readings
LEFT JOIN (SELECT full_date, warehouse_name, count(*) AS n FROM dated_sales GROUP BY ALL)
    USING (full_date, warehouse_name)
GROUP BY warehouse_name, month_start
