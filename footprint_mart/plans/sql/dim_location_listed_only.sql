WITH candidates AS (
    SELECT warehouse_id AS location_id, warehouse_name, full_date FROM dated_sales
    WHERE warehouse_id IS NOT NULL AND length(warehouse_name) <= 100
), proposals AS (
    SELECT * FROM candidates JOIN site_lookup USING (warehouse_name)
    QUALIFY row_number() OVER (PARTITION BY warehouse_name ORDER BY full_date, location_id) = 1
)
SELECT *, 'stored' AS status FROM dim_location
UNION ALL
SELECT location_id, warehouse_name, city, 'US', region, 'added'
FROM proposals ANTI JOIN dim_location USING (location_id)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY warehouse_name) = 1
UNION ALL
SELECT DISTINCT location_id, NULL, NULL, NULL, NULL, 'left_out'
FROM candidates ANTI JOIN dim_location USING (location_id) ANTI JOIN proposals USING (location_id)
