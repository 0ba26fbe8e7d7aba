SELECT DISTINCT warehouse_id, warehouse_name, coalesce(city, 'Unknown') AS city,
    coalesce(region, 'Unknown') AS region
FROM sales LEFT JOIN site_lookup USING (warehouse_name)
