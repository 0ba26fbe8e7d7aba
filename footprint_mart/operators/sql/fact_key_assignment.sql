WITH all_dates AS (
    SELECT date_id, full_date FROM dim_date
    UNION ALL
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date),
        full_date
    FROM (SELECT full_date FROM dated_sales EXCEPT SELECT full_date FROM dim_date)
)
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_daily)
        + row_number() OVER (ORDER BY full_date, warehouse_id, product_id, units_sold, revenue) AS fact_id,
    date_id, full_date, warehouse_id AS location_id, product_id, units_sold, revenue
FROM dated_sales JOIN all_dates USING (full_date)
