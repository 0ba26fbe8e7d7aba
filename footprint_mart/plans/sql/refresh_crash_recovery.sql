WITH
-- include plans/whole_feed_steps
SELECT 'stopped' AS phase, count(*) AS facts,
    (SELECT count(*) FROM dim_location) AS locations,
    (SELECT count(*) FROM dim_product) AS products,
    (SELECT count(*) FROM dim_date) AS dates,
    (SELECT count(*) FROM etl_log WHERE status = 'SUCCESS') AS success_runs,
    coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg
FROM fact_daily
UNION ALL
SELECT unnest(['restarted', 'repeated']), count(*),
    (SELECT count(*) FROM (SELECT location_id FROM dim_location UNION SELECT location_id FROM new_facts)),
    (SELECT count(*) FROM (SELECT product_id FROM dim_product UNION SELECT product_id FROM new_facts)),
    (SELECT count(*) FROM (SELECT full_date FROM dim_date UNION SELECT full_date FROM new_facts)),
    (SELECT count(*) + 1 FROM etl_log WHERE status = 'SUCCESS'),
    coalesce(sum(revenue), 0)::DECIMAL(22, 2), coalesce(sum(co2_kg), 0)::DECIMAL(20, 4)
FROM new_facts
