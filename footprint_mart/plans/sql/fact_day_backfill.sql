WITH
-- include plans/weighed_feed_steps
, earlier AS (
    SELECT * FROM fact_daily LEFT JOIN dim_date USING (date_id)
), afterwards AS (
    SELECT *, true AS replaced FROM new_facts
    UNION ALL BY NAME
    SELECT *, false AS replaced FROM earlier ANTI JOIN new_facts USING (full_date)
)
SELECT full_date, replaced,
    (SELECT count(*) FROM earlier e WHERE e.full_date IS NOT DISTINCT FROM a.full_date) AS facts_before,
    count(*) AS facts_after,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(co2_kg), 0)::DECIMAL(20, 4) AS co2_kg,
    coalesce(sum(energy_kwh), 0)::DECIMAL(20, 4) AS energy_kwh,
    coalesce(sum(waste_kg), 0)::DECIMAL(20, 4) AS waste_kg
FROM afterwards a GROUP BY full_date, replaced
