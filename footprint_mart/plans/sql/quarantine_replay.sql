-- fact_id is left out: any unique keys above the earlier ones are right.
WITH loaded AS (
    WITH run_sales AS MATERIALIZED (SELECT *, 1 AS run, row_number() OVER () AS number FROM sales),
    run_energy AS (SELECT *, 1 AS run FROM energy),
    run_waste AS (SELECT *, 1 AS run FROM waste),
    -- include plans/load_steps
    SELECT DISTINCT sale.number, full_date, location_id, warehouse_name, product_id, product_name
    FROM new_facts
), run_sales AS (
    SELECT 1 AS run, full_date, units_sold, revenue,
        coalesce(s.warehouse_id, (
            SELECT if(count(DISTINCT location_id) = 1, min(location_id), NULL) FROM loaded l
            WHERE l.full_date = s.full_date AND l.warehouse_name = s.warehouse_name)) AS warehouse_id,
        coalesce(s.product_id, (
            SELECT if(count(DISTINCT l.product_id) = 1, min(l.product_id), NULL) FROM loaded l
            WHERE l.full_date = s.full_date AND l.product_name = s.product_name)) AS product_id,
        if(length(s.warehouse_name) <= 100, s.warehouse_name, (
            SELECT l.warehouse_name FROM loaded l
            WHERE l.full_date = s.full_date AND l.location_id = s.warehouse_id
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS warehouse_name,
        if(length(s.product_name) <= 200, s.product_name, (
            SELECT l.product_name FROM loaded l
            WHERE l.full_date = s.full_date AND l.product_id = s.product_id
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS product_name
    FROM dated_sales s
    WHERE s.warehouse_id IS NULL OR s.product_id IS NULL
        OR (length(s.warehouse_name) <= 100 AND length(s.product_name) <= 200) IS NOT TRUE
),
run_energy AS (SELECT *, 1 AS run FROM energy),
run_waste AS (SELECT *, 1 AS run FROM waste),
-- include plans/load_steps
SELECT full_date, location_id, product_id, units_sold, revenue, co2_kg, energy_kwh, waste_kg
FROM new_facts
