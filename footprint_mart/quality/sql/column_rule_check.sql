WITH marks AS (
    SELECT 'sales' AS feed, unnest([
        ('date', 'valid_date', full_date IS NULL),
        ('warehouse_id', 'not_null', warehouse_id IS NULL),
        ('warehouse_name', 'not_null', warehouse_name IS NULL),
        ('product_id', 'not_null', product_id IS NULL),
        ('product_name', 'not_null', product_name IS NULL),
        ('units_sold', 'not_null', units_sold IS NULL),
        ('warehouse_name', 'max_length', length(warehouse_name) > 100),
        ('product_name', 'max_length', length(product_name) > 200),
        ('revenue', 'in_range', try_cast(coalesce(revenue, 0)::VARCHAR AS DECIMAL(12, 2)) IS NULL),
        ('warehouse_id', 'one_name', warehouse_id IN (
            SELECT warehouse_id FROM sales GROUP BY ALL HAVING count(DISTINCT warehouse_name) > 1))
    ]) AS mark, received_at
    FROM (SELECT 1) LEFT JOIN sales ON true
    UNION ALL
    SELECT 'energy', unnest([
        ('report_date', 'valid_date', full_date IS NULL),
        ('energy_kwh', 'in_range', try_cast(coalesce(energy_kwh / 5, 0)::VARCHAR AS DECIMAL(10, 4)) IS NULL)
    ]), received_at
    FROM (SELECT 1) LEFT JOIN energy ON true
    UNION ALL
    SELECT 'waste', unnest([
        ('trans_date', 'valid_date', full_date IS NULL),
        ('category', 'max_length', length(category) > 100),
        ('waste_kg', 'in_range', try_cast(coalesce(waste_kg, 0)::VARCHAR AS DECIMAL(10, 4)) IS NULL),
        ('co2_kg', 'in_range', try_cast(coalesce(co2_kg, 0)::VARCHAR AS DECIMAL(10, 4)) IS NULL)
    ]), received_at
    FROM (SELECT 1) LEFT JOIN waste ON true
)
-- The outer joins keep the rules of an empty feed; received_at is never null in a real row.
SELECT feed, mark[1] AS column_name, mark[2] AS rule,
    count(received_at) FILTER (mark[3]) AS violations, count(received_at) AS rows_checked
FROM marks GROUP BY ALL
