-- Builds joined_rows and new_facts, run by run, from run_sales, run_energy and run_waste.
cleaned_waste AS (
    SELECT * REPLACE (coalesce(co2_kg, CASE WHEN category IS NOT NULL
        THEN median(co2_kg) OVER (PARTITION BY run, category) END) AS co2_kg)
    FROM (
        SELECT * FROM run_waste WHERE full_date IS NOT NULL
        QUALIFY waste_kg >= 0 OR count(*) FILTER (waste_kg < 0) OVER (PARTITION BY run) = 0)
), joined_rows AS (
    SELECT s AS sale, s.run, s.full_date, warehouse_id AS location_id, s.warehouse_name, product_id,
        s.product_name, category, units_sold,
        try_cast(s.revenue::VARCHAR AS DECIMAL(12, 2)) AS stored_revenue,
        try_cast(coalesce(w.co2_kg, 0)::VARCHAR AS DECIMAL(10, 4)) AS stored_co2,
        try_cast(coalesce(round_even(e.energy_kwh / 5, 4), 0)::VARCHAR AS DECIMAL(10, 4)) AS stored_kwh,
        try_cast(coalesce(w.waste_kg, 0)::VARCHAR AS DECIMAL(10, 4)) AS stored_waste,
        CASE
            WHEN warehouse_id IS NULL THEN 'missing_warehouse_id'
            WHEN s.warehouse_name IS NULL THEN 'missing_warehouse_name'
            WHEN product_id IS NULL THEN 'missing_product_id'
            WHEN s.product_name IS NULL THEN 'missing_product_name'
            WHEN units_sold IS NULL THEN 'missing_units_sold'
            WHEN length(s.warehouse_name) > 100 THEN 'warehouse_name_too_long'
            WHEN length(s.product_name) > 200 THEN 'product_name_too_long'
            WHEN length(category) > 100 THEN 'category_too_long'
            WHEN stored_revenue IS NULL AND s.revenue IS NOT NULL THEN 'revenue_out_of_range'
            WHEN stored_co2 IS NULL THEN 'co2_kg_out_of_range'
            WHEN stored_kwh IS NULL THEN 'energy_kwh_out_of_range'
            WHEN stored_waste IS NULL THEN 'waste_kg_out_of_range'
        END AS reason
    FROM run_sales s
    LEFT JOIN cleaned_waste w ON s.run = w.run AND s.full_date = w.full_date
        AND s.warehouse_name IS NOT DISTINCT FROM w.warehouse_name
        AND s.product_name IS NOT DISTINCT FROM w.product_name
    LEFT JOIN run_energy e ON s.run = e.run AND s.full_date = e.full_date
        AND s.warehouse_name IS NOT DISTINCT FROM e.warehouse_name
    WHERE s.full_date IS NOT NULL
), new_facts AS (
    SELECT * RENAME (
        stored_revenue AS revenue, stored_co2 AS co2_kg, stored_kwh AS energy_kwh,
        stored_waste AS waste_kg)
    FROM joined_rows WHERE reason IS NULL
), first_listed_ids AS (
    SELECT location_id, warehouse_name, region FROM new_facts JOIN site_lookup USING (warehouse_name)
    QUALIFY row_number() OVER (PARTITION BY warehouse_name ORDER BY full_date, location_id) = 1
)
