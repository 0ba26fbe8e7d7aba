SELECT feed, warehouse_name, count(*) AS row_count,
    count(*) FILTER (received_at::DATE - full_date > 1) AS late_rows,
    avg(received_at::DATE - full_date) AS mean_lag_days,
    max(received_at::DATE - full_date)::INT AS max_lag_days, max(full_date) AS last_day
FROM (
    SELECT 'sales' AS feed, warehouse_name, full_date, received_at FROM dated_sales
    UNION ALL SELECT 'energy', warehouse_name, full_date, received_at FROM dated_energy
    UNION ALL SELECT 'waste', warehouse_name, full_date, received_at FROM dated_waste)
GROUP BY ALL
