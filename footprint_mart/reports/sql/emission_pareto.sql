WITH running AS (
    SELECT *, row_number() OVER largest_first AS position, sum(co2_kg) OVER largest_first AS so_far,
        sum(co2_kg) OVER () AS whole
    FROM (
        SELECT product_id, product_name, sum(co2_kg)::DECIMAL(20, 4) AS co2_kg
        FROM fact_daily JOIN dim_product USING (product_id) GROUP BY ALL)
    WHERE co2_kg > 0 WINDOW largest_first AS (ORDER BY co2_kg DESC, product_id)
)
SELECT product_id, product_name, co2_kg, position, so_far / whole AS cumulative_share,
    CASE WHEN (so_far - co2_kg) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - co2_kg) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS band
FROM running
