-- fact_id is left out: any unique keys above the stored ones are right.
WITH
-- include plans/weighed_feed_steps
SELECT full_date, location_id, product_id, units_sold, revenue, co2_kg, energy_kwh, waste_kg
FROM new_facts
WHERE location_id IN (SELECT location_id FROM dim_location UNION SELECT location_id FROM first_listed_ids)
