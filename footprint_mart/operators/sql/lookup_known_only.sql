SELECT DISTINCT warehouse_id, warehouse_name, city, region
FROM sales JOIN site_lookup USING (warehouse_name)
