WITH run_sales AS (
    SELECT *, 1 AS run FROM dated_sales
    QUALIFY row_number() OVER (PARTITION BY full_date, warehouse_name, product_name
        ORDER BY received_at DESC, warehouse_id DESC, product_id DESC, units_sold DESC, revenue DESC) = 1
), run_energy AS (
    SELECT *, 1 AS run FROM dated_energy
    QUALIFY row_number() OVER (PARTITION BY full_date, warehouse_name
        ORDER BY received_at DESC, city DESC, energy_kwh DESC, solar_pct DESC, notes DESC) = 1
), run_waste AS (
    SELECT *, 1 AS run FROM dated_waste
    QUALIFY row_number() OVER (PARTITION BY full_date, warehouse_name, product_name
        ORDER BY received_at DESC, category DESC, waste_kg DESC, co2_kg DESC) = 1
),
-- include plans/load_steps
, incoming AS (
    SELECT full_date, location_id, product_id, units_sold, revenue, co2_kg, energy_kwh, waste_kg
    FROM new_facts
    QUALIFY row_number() OVER (
        PARTITION BY full_date, location_id, product_id ORDER BY warehouse_name, product_name) = 1
), earlier AS (
    SELECT fact_id AS stored_fact_id, full_date, location_id, product_id, units_sold, revenue,
        co2_kg, energy_kwh, waste_kg
    FROM fact_daily LEFT JOIN dim_date USING (date_id)
)
SELECT *, 'unchanged' AS action FROM earlier ANTI JOIN incoming USING (full_date, location_id, product_id)
UNION ALL
SELECT stored_fact_id, incoming.*, if(stored_fact_id IS NULL, 'inserted', 'updated')
FROM incoming LEFT JOIN earlier USING (full_date, location_id, product_id)
