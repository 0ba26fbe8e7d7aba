-- p50, p90 and p99 are left out: they are estimates.
SELECT category, month_start, count(*) AS facts
FROM fact_daily JOIN dates USING (date_id) JOIN products USING (product_id)
WHERE units_sold > 0 AND waste_kg > 0 GROUP BY ALL
