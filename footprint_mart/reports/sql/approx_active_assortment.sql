-- products and listings are left out: they are estimates.
SELECT ['region_month', 'region', NULL, 'all'][grouping(region, month_start) + 1] AS level,
    region, month_start, count(*) AS facts
FROM fact_daily JOIN dates USING (date_id) JOIN dim_location USING (location_id)
WHERE product_id IS NOT NULL GROUP BY ROLLUP (region, month_start) HAVING count(*) > 0
