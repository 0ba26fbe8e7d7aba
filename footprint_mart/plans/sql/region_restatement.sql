SELECT l.region AS old_region, coalesce(s.region, l.region) AS new_region,
    count(DISTINCT location_id) AS locations, count(fact_id) AS facts,
    coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg,
    coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM dim_location l LEFT JOIN site_lookup s USING (warehouse_name) LEFT JOIN fact_daily USING (location_id)
GROUP BY ALL
