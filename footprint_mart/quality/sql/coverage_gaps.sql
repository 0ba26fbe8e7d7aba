WITH named_sales AS (
    SELECT * FROM dated_sales WHERE warehouse_name IS NOT NULL AND product_name IS NOT NULL
), grid AS (
    SELECT warehouse_name, product_name,
        unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS day
    FROM named_sales GROUP BY GROUPING SETS ((warehouse_name, product_name), (warehouse_name))
), missing AS (
    SELECT unnest(if(product_name IS NULL, ['energy'], ['sales', 'waste'])) AS feed, * FROM grid
    EXCEPT SELECT 'sales', warehouse_name, product_name, full_date FROM dated_sales
    EXCEPT SELECT 'waste', warehouse_name, product_name, full_date FROM dated_waste
    EXCEPT SELECT 'energy', warehouse_name, NULL, full_date FROM dated_energy
)
SELECT feed, warehouse_name, product_name, min(day) AS gap_start, max(day) AS gap_end,
    count(*)::INT AS gap_days
FROM (
    SELECT *, day - (row_number() OVER (
        PARTITION BY feed, warehouse_name, product_name ORDER BY day))::INT AS stretch
    FROM missing)
GROUP BY feed, warehouse_name, product_name, stretch
