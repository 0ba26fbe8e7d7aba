-- fact_id is left out: it runs from 1 in any order.
WITH
-- include sources/document_steps
, delivered AS (SELECT *, 1 AS run FROM doc_rows WHERE feed <> 'waste' OR waste_kg >= 0),
-- include plans/delivered_steps
-- include plans/load_steps
SELECT full_date, location_id, product_id, units_sold, revenue, co2_kg, energy_kwh, waste_kg
FROM new_facts
WHERE location_id IN (SELECT location_id FROM dim_location UNION SELECT location_id FROM first_listed_ids)
