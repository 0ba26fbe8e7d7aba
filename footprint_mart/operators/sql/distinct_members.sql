SELECT 'product' AS kind, product_id AS member_id, product_name AS member_name, category
FROM sales_with_waste
UNION
SELECT 'warehouse', warehouse_id, warehouse_name, NULL FROM sales_with_waste
