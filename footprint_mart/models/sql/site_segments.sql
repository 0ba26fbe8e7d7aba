-- segment is left out: it is tested by how tight the groups are.
SELECT location_id, sum(units_sold) / count(*) AS units_per_fact,
    sum(waste_kg) / sum(units_sold) AS waste_per_unit, sum(energy_kwh) / sum(units_sold) AS kwh_per_unit
FROM fact_daily WHERE location_id IS NOT NULL GROUP BY location_id
HAVING sum(units_sold) > 0 AND sum(waste_kg) > 0 AND sum(energy_kwh) > 0
