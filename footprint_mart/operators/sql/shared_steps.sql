WITH sales AS (
    SELECT * REPLACE (CASE WHEN isfinite(revenue) THEN revenue END AS revenue),
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS full_date
    FROM sales_feed
), energy AS (
    SELECT * REPLACE (
            CASE WHEN isfinite(energy_kwh) THEN energy_kwh END AS energy_kwh,
            CASE WHEN isfinite(solar_pct) THEN solar_pct END AS solar_pct),
        location AS warehouse_name,
        CASE WHEN regexp_full_match(report_date, '\d\d?/\d\d?/\d{4}') AND report_date NOT LIKE '%0000'
            THEN try_strptime(report_date, '%d/%m/%Y')::DATE END AS full_date
    FROM energy_feed
), waste AS (
    SELECT * REPLACE (
            CASE WHEN isfinite(waste_kg) THEN waste_kg END AS waste_kg,
            CASE WHEN isfinite(co2_kg) THEN co2_kg END AS co2_kg),
        wh_name AS warehouse_name, prod_name AS product_name,
        CASE WHEN regexp_full_match(trans_date, '\d{8}') AND trans_date NOT LIKE '0000%'
            THEN try_strptime(trans_date, '%Y%m%d')::DATE END AS full_date
    FROM waste_feed
), dated_sales AS (
    SELECT * FROM sales WHERE full_date IS NOT NULL
), dated_energy AS (
    SELECT * FROM energy WHERE full_date IS NOT NULL
), dated_waste AS (
    SELECT * FROM waste WHERE full_date IS NOT NULL
), kept_waste AS (
    SELECT *,
        CASE WHEN category IS NOT NULL THEN median(co2_kg) OVER (PARTITION BY category) END AS fill
    FROM dated_waste WHERE waste_kg >= 0
), sales_with_waste AS (
    SELECT s.full_date, warehouse_id, s.warehouse_name, product_id, s.product_name, units_sold,
        revenue, category, waste_kg, co2_kg, fill
    FROM dated_sales s LEFT JOIN kept_waste w ON s.full_date = w.full_date
        AND s.warehouse_name IS NOT DISTINCT FROM w.warehouse_name
        AND s.product_name IS NOT DISTINCT FROM w.product_name
), merged AS (
    SELECT s.*, energy_kwh, e.full_date IS NOT NULL AS has_energy
    FROM sales_with_waste s LEFT JOIN dated_energy e ON s.full_date = e.full_date
        AND s.warehouse_name IS NOT DISTINCT FROM e.warehouse_name
), readings AS (
    SELECT full_date, warehouse_name, energy_kwh
    FROM dated_energy WHERE warehouse_name IS NOT NULL AND energy_kwh >= 0
    QUALIFY row_number() OVER (
        PARTITION BY full_date, warehouse_name ORDER BY received_at DESC, energy_kwh DESC) = 1
), products AS (
    SELECT * REPLACE (coalesce(category, 'Electronics') AS category) FROM dim_product
), dates AS (
    SELECT *, date_trunc('month', full_date)::DATE AS month_start FROM dim_date
), star AS (
    SELECT * FROM fact_daily
    JOIN dates USING (date_id) JOIN dim_location USING (location_id) JOIN products USING (product_id)
)
