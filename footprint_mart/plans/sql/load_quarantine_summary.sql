WITH
-- include plans/whole_feed_steps
SELECT origin, reason, count(*) AS row_count FROM (
    SELECT 'joined' AS origin, reason FROM joined_rows WHERE reason IS NOT NULL
    UNION ALL SELECT 'sales', 'undated' FROM sales WHERE full_date IS NULL
    UNION ALL SELECT 'energy', 'undated' FROM energy WHERE full_date IS NULL
    UNION ALL SELECT 'waste', 'undated' FROM waste WHERE full_date IS NULL)
GROUP BY ALL
