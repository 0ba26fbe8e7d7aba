WITH sold AS (
    SELECT full_date, warehouse_name, product_name, count(*) AS sales_rows,
        coalesce(sum(revenue), 0) AS revenue
    FROM dated_sales GROUP BY ALL
), matched AS (
    SELECT *,
        (SELECT count(*) FROM kept_waste w WHERE w.full_date = s.full_date
            AND w.warehouse_name IS NOT DISTINCT FROM s.warehouse_name
            AND w.product_name IS NOT DISTINCT FROM s.product_name) AS waste_rows,
        (SELECT count(*) FROM dated_energy e WHERE e.full_date = s.full_date
            AND e.warehouse_name IS NOT DISTINCT FROM s.warehouse_name) AS energy_rows
    FROM sold s
)
SELECT * EXCLUDE (revenue, fanout), sales_rows * fanout AS merged_rows,
    revenue * (fanout - 1) AS extra_revenue
FROM (SELECT *, greatest(waste_rows, 1) * greatest(energy_rows, 1) AS fanout FROM matched)
WHERE fanout > 1
