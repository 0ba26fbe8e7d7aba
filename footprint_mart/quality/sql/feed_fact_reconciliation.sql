WITH
-- include plans/weighed_feed_steps
, sides AS (
    SELECT full_date, location_id, product_id, is_stored, count(*) AS facts,
        coalesce(sum(units_sold), 0) AS units, coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(co2_kg), 0) AS co2, coalesce(sum(energy_kwh), 0) AS kwh,
        coalesce(sum(waste_kg), 0) AS waste
    FROM (
        SELECT *, false AS is_stored FROM new_facts
        UNION ALL BY NAME
        SELECT *, true AS is_stored FROM fact_daily JOIN dim_date USING (date_id)
        WHERE full_date IN (SELECT full_date FROM new_facts))
    GROUP BY full_date, location_id, product_id, is_stored
)
SELECT coalesce(e.full_date, s.full_date) AS full_date,
    coalesce(e.location_id, s.location_id) AS location_id,
    coalesce(e.product_id, s.product_id) AS product_id,
    coalesce(e.facts, 0) AS expected_facts, coalesce(s.facts, 0) AS stored_facts,
    (coalesce(e.units, 0) - coalesce(s.units, 0))::BIGINT AS units_diff,
    (coalesce(e.revenue, 0) - coalesce(s.revenue, 0))::DECIMAL(22, 2) AS revenue_diff,
    (coalesce(e.co2, 0) - coalesce(s.co2, 0))::DECIMAL(20, 4) AS co2_diff_kg,
    (coalesce(e.kwh, 0) - coalesce(s.kwh, 0))::DECIMAL(20, 4) AS energy_diff_kwh,
    (coalesce(e.waste, 0) - coalesce(s.waste, 0))::DECIMAL(20, 4) AS waste_diff_kg,
    CASE WHEN stored_facts = 0 THEN 'not_loaded'
        WHEN expected_facts = 0 THEN 'not_in_feeds'
        WHEN expected_facts <> stored_facts THEN 'count_differs'
        WHEN (e.units, e.revenue, e.co2, e.kwh, e.waste) <> (s.units, s.revenue, s.co2, s.kwh, s.waste)
            THEN 'value_differs'
        ELSE 'match' END AS outcome
FROM (SELECT * FROM sides WHERE NOT is_stored) e
FULL JOIN (SELECT * FROM sides WHERE is_stored) s ON e.full_date = s.full_date
    AND e.location_id IS NOT DISTINCT FROM s.location_id
    AND e.product_id IS NOT DISTINCT FROM s.product_id
