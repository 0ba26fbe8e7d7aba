SELECT full_date, year, month, quarter, warehouse_name, city, region, product_name, category,
    units_sold, revenue, co2_kg, energy_kwh, waste_kg
FROM star ORDER BY full_date, warehouse_name, product_name
