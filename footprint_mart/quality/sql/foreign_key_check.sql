SELECT source_table, dimension, missing_key, count(*) AS row_count FROM (
    SELECT 'fact_daily' AS source_table, 'dim_date' AS dimension, date_id::VARCHAR AS missing_key
    FROM fact_daily ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_daily', 'dim_location', location_id::VARCHAR
    FROM fact_daily ANTI JOIN dim_location USING (location_id)
    UNION ALL SELECT 'fact_daily', 'dim_product', product_id::VARCHAR
    FROM fact_daily ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'sales_feed', 'dim_date', full_date::VARCHAR
    FROM sales ANTI JOIN dim_date USING (full_date)
    UNION ALL SELECT 'sales_feed', 'dim_location', warehouse_id::VARCHAR
    FROM sales ANTI JOIN dim_location ON warehouse_id = location_id
    UNION ALL SELECT 'sales_feed', 'dim_product', product_id::VARCHAR
    FROM sales ANTI JOIN dim_product USING (product_id))
WHERE missing_key IS NOT NULL GROUP BY ALL
