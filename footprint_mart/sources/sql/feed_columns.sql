-- Gathers cells of name and text into the columns that any feed may have.
max(text) FILTER (name IN ('date', 'report_date', 'trans_date')) AS date_text,
try_cast(max(text) FILTER (name = 'warehouse_id') AS BIGINT) AS warehouse_id,
max(text) FILTER (name IN ('warehouse_name', 'location', 'wh_name')) AS warehouse_name,
try_cast(max(text) FILTER (name = 'product_id') AS BIGINT) AS product_id,
max(text) FILTER (name IN ('product_name', 'prod_name')) AS product_name,
try_cast(max(text) FILTER (name = 'units_sold') AS INT) AS units_sold,
try_cast(max(text) FILTER (name = 'revenue') AS DOUBLE) AS revenue,
max(text) FILTER (name = 'city') AS city,
try_cast(max(text) FILTER (name = 'energy_kwh') AS DOUBLE) AS energy_kwh,
try_cast(max(text) FILTER (name = 'solar_pct') AS DOUBLE) AS solar_pct,
max(text) FILTER (name = 'notes') AS notes,
max(text) FILTER (name = 'category') AS category,
try_cast(max(text) FILTER (name = 'waste_kg') AS DOUBLE) AS waste_kg,
try_cast(max(text) FILTER (name = 'co2_kg') AS DOUBLE) AS co2_kg
