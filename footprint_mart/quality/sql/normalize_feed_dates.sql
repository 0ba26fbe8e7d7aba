SELECT feed, date_text, full_date, count(*) AS row_count,
    coalesce(feed = 'energy' AND day(full_date) <= 12 AND day(full_date) <> month(full_date), false)
        AS ambiguous
FROM (
    SELECT 'sales' AS feed, date AS date_text, full_date FROM sales
    UNION ALL SELECT 'energy', report_date, full_date FROM energy
    UNION ALL SELECT 'waste', trans_date, full_date FROM waste)
GROUP BY feed, date_text, full_date
