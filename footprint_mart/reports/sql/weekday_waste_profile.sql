WITH joined AS (
    SELECT * FROM fact_daily JOIN dim_date USING (date_id) JOIN products USING (product_id)
), usual AS (
    SELECT category, coalesce(sum(waste_kg), 0) / count(DISTINCT full_date) AS per_day
    FROM joined GROUP BY ALL
), weekdays AS (
    SELECT category, day_of_week, count(DISTINCT full_date) AS days,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(waste_kg), 0)::DECIMAL(20, 4) AS waste_kg
    FROM joined GROUP BY ALL
)
SELECT weekdays.*, if(units_sold > 0, waste_kg / units_sold, NULL) AS waste_per_unit,
    waste_kg / days / nullif(per_day, 0) AS waste_index
FROM weekdays JOIN usual USING (category)
