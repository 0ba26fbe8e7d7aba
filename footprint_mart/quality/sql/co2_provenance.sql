SELECT warehouse_name, month_start, origin, count(*) AS row_count, sum(co2_kg) AS co2_kg FROM (
    SELECT warehouse_name, date_trunc('month', full_date)::DATE AS month_start,
        CASE WHEN co2_kg IS NOT NULL THEN 'reported'
            WHEN fill IS NOT NULL THEN 'imputed'
            WHEN waste_kg IS NOT NULL THEN 'unfilled'
            WHEN EXISTS (SELECT 1 FROM dated_waste w WHERE w.full_date = s.full_date
                AND w.warehouse_name IS NOT DISTINCT FROM s.warehouse_name
                AND w.product_name IS NOT DISTINCT FROM s.product_name) THEN 'rejected'
            ELSE 'no_waste' END AS origin,
        coalesce(co2_kg, fill, 0) AS co2_kg
    FROM sales_with_waste s)
GROUP BY ALL
