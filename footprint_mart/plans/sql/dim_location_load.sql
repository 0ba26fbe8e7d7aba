SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT warehouse_id, warehouse_name, coalesce(city, 'Unknown'), 'US', coalesce(region, 'Unknown'), true
FROM dated_sales LEFT JOIN site_lookup USING (warehouse_name)
WHERE length(warehouse_name) <= 100 AND warehouse_id IS NOT NULL
    AND warehouse_id NOT IN (SELECT location_id FROM dim_location)
QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY full_date, warehouse_name) = 1
