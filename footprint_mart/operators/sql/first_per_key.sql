SELECT warehouse_name, full_date, warehouse_id FROM dated_sales
QUALIFY row_number() OVER (PARTITION BY warehouse_name ORDER BY full_date, warehouse_id) = 1
