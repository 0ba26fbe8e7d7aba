-- fact_id is left out: any unique keys above the stored ones are right.
WITH
-- include plans/whole_feed_steps
, regions AS (
    SELECT location_id, region FROM dim_location
    UNION ALL
    SELECT location_id, coalesce(region, 'Unknown')
    FROM new_facts LEFT JOIN site_lookup USING (warehouse_name)
    WHERE location_id NOT IN (SELECT location_id FROM dim_location)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY full_date, warehouse_name) = 1
)
SELECT full_date, location_id, product_id, region, units_sold, revenue, co2_kg, energy_kwh, waste_kg
FROM new_facts JOIN regions USING (location_id)
