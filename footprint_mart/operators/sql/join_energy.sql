SELECT s.full_date, warehouse_id, s.warehouse_name, product_id, product_name, units_sold, revenue,
    energy_kwh
FROM dated_sales s LEFT JOIN dated_energy e ON s.full_date = e.full_date
    AND s.warehouse_name IS NOT DISTINCT FROM e.warehouse_name
