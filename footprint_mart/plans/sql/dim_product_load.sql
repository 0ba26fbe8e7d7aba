SELECT *, false AS is_new FROM dim_product
UNION ALL
SELECT product_id, product_name, category, NULL, true
FROM sales_with_waste ANTI JOIN dim_product USING (product_id)
WHERE product_id IS NOT NULL AND length(product_name) <= 200 AND coalesce(length(category), 0) <= 100
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY full_date, warehouse_id, product_name, category) = 1
