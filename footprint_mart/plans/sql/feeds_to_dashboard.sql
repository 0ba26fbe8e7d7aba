WITH
-- include plans/weighed_feed_steps
, locations AS (
    SELECT location_id, min(warehouse_name) AS name, arg_min(region, warehouse_name) AS region
    FROM first_listed_ids GROUP BY ALL
), loaded AS (
    SELECT *, coalesce(first_value(category) OVER (
        PARTITION BY product_id ORDER BY full_date, location_id, product_name, category
    ), 'Electronics') AS shown_category
    FROM new_facts JOIN locations USING (location_id)
)
SELECT 'co2_trend_by_region' AS view_name, region AS label, year(full_date)::INT AS year,
    month(full_date)::INT AS month, sum(co2_kg)::DECIMAL(24, 4) AS total
FROM loaded GROUP BY ALL
UNION ALL
SELECT 'revenue_by_warehouse', name, NULL, NULL, sum(revenue)::DECIMAL(24, 4) FROM loaded GROUP BY name
UNION ALL
SELECT 'co2_by_category', shown_category, NULL, NULL, sum(co2_kg)::DECIMAL(24, 4)
FROM loaded GROUP BY shown_category
