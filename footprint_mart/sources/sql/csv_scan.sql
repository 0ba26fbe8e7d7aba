SELECT 'sales' AS feed, date AS date_text, warehouse_id, warehouse_name, product_id, product_name,
    units_sold, revenue
FROM sales
UNION ALL BY NAME
SELECT 'energy' AS feed, report_date AS date_text, warehouse_name, city, energy_kwh, solar_pct, notes
FROM energy
UNION ALL BY NAME
SELECT 'waste' AS feed, trans_date AS date_text, warehouse_name, product_name, category, waste_kg, co2_kg
FROM waste
