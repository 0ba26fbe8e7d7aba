SELECT s.full_date, s.warehouse_name, s.product_name, units_sold, revenue,
    s.received_at AS sale_received_at, waste_kg, co2_kg, w.received_at AS waste_received_at
FROM dated_sales s LEFT JOIN kept_waste w
    ON w.full_date = s.full_date AND w.warehouse_name = s.warehouse_name
    AND w.product_name = s.product_name
    AND w.received_at BETWEEN s.received_at - INTERVAL 7 DAY AND s.received_at + INTERVAL 7 DAY
WHERE s.warehouse_name IS NOT NULL AND s.product_name IS NOT NULL
