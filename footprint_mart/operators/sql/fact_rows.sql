WITH
-- include plans/weighed_feed_steps
SELECT full_date, location_id, product_id, units_sold, revenue, co2_kg, energy_kwh, waste_kg
FROM new_facts
