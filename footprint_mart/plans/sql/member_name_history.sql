WITH daily AS (
    SELECT kind, member_id, full_date, member_name FROM (
        SELECT 'warehouse' AS kind, warehouse_id AS member_id, warehouse_name AS member_name, full_date
        FROM dated_sales
        UNION ALL SELECT 'product', product_id, product_name, full_date FROM dated_sales)
    WHERE member_id IS NOT NULL AND member_name IS NOT NULL
    GROUP BY kind, member_id, full_date, member_name
    QUALIFY row_number() OVER (
        PARTITION BY kind, member_id, full_date ORDER BY count(*) DESC, member_name) = 1
), renamings AS (
    SELECT * FROM daily
    QUALIFY member_name IS DISTINCT FROM lag(member_name) OVER (PARTITION BY kind, member_id ORDER BY full_date)
)
SELECT kind, member_id, (row_number() OVER in_time)::INT AS version, member_name,
    full_date AS valid_from, lead(full_date) OVER in_time AS valid_to
FROM renamings WINDOW in_time AS (PARTITION BY kind, member_id ORDER BY full_date)
