WITH sums AS (
    SELECT region, month_start, product_id, product_name,
        coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg
    FROM star GROUP BY ALL
)
SELECT region, month_start,
    (row_number() OVER (PARTITION BY region, month_start ORDER BY co2_kg DESC, product_id))::INT AS position,
    product_id, product_name, co2_kg,
    co2_kg / nullif(sum(co2_kg) OVER (PARTITION BY region, month_start), 0) AS share
FROM sums QUALIFY position <= 10
