SELECT 'waste' AS feed, full_date, warehouse_name, product_name, count(*) AS row_count,
    sum(waste_kg) AS waste_kg, sum(co2_kg) AS co2_kg, NULL::DOUBLE AS energy_kwh
FROM kept_waste w ANTI JOIN dated_sales s ON s.full_date = w.full_date
    AND s.warehouse_name IS NOT DISTINCT FROM w.warehouse_name
    AND s.product_name IS NOT DISTINCT FROM w.product_name
GROUP BY ALL
UNION ALL
SELECT 'energy', full_date, warehouse_name, NULL, count(*), NULL, NULL, sum(energy_kwh)
FROM dated_energy e ANTI JOIN dated_sales s ON s.full_date = e.full_date
    AND s.warehouse_name IS NOT DISTINCT FROM e.warehouse_name
GROUP BY ALL
