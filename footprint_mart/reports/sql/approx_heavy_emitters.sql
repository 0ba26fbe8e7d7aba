WITH emitting AS (SELECT *, sum(co2_kg) OVER () AS whole FROM fact_daily WHERE co2_kg > 0)
SELECT kind, member_id, sum(co2_kg)::DOUBLE AS estimated_co2_kg, whole::DECIMAL(20, 4) AS total_co2_kg
FROM (
    SELECT 'warehouse' AS kind, location_id AS member_id, co2_kg, whole FROM emitting
    UNION ALL SELECT 'product', product_id, co2_kg, whole FROM emitting)
WHERE member_id IS NOT NULL GROUP BY kind, member_id, whole HAVING sum(co2_kg) * 200 >= whole
