-- Builds run_sales, run_energy and run_waste from the dated rows of any feed in delivered.
dated_rows AS (
    SELECT *, CASE
        WHEN feed = 'sales' AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN feed = 'energy' AND regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_text, '%d/%m/%Y')
        WHEN feed = 'waste' AND regexp_full_match(date_text, '\d{8}')
            THEN try_strptime(date_text, '%Y%m%d') END::DATE AS full_date
    FROM delivered WHERE full_date IS NOT NULL
),
run_sales AS (SELECT * EXCLUDE (category) FROM dated_rows WHERE feed = 'sales'),
run_energy AS (SELECT run, full_date, warehouse_name, energy_kwh FROM dated_rows WHERE feed = 'energy'),
run_waste AS (
    SELECT run, full_date, warehouse_name, product_name, category, waste_kg, co2_kg
    FROM dated_rows WHERE feed = 'waste'
),
