SELECT DISTINCT date, warehouse_id, warehouse_name, product_id, product_name, units_sold, revenue
FROM sales
