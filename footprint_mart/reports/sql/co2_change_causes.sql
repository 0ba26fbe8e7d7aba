WITH months AS (
    SELECT [region] AS place, month_start, product_id, coalesce(sum(units_sold), 0) AS units,
        coalesce(sum(co2_kg), 0) AS kg
    FROM star GROUP BY ALL
), pairs AS (
    SELECT *, units > 0 AND old_units > 0 AS in_both
    FROM months FULL JOIN (
        SELECT place, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, product_id,
            units AS old_units, kg AS old_kg
        FROM months) USING (place, month_start, product_id)
)
SELECT place[1] AS region, month_start, (sum(kg) - sum(old_kg))::DECIMAL(20, 4) AS change_kg,
    sum(if(in_both, (units - old_units) * (kg / units + old_kg / old_units) / 2, 0)) AS volume_kg,
    sum(if(in_both, (kg / units - old_kg / old_units) * (units + old_units) / 2, 0)) AS intensity_kg,
    sum(if(in_both, 0, coalesce(kg, 0) - coalesce(old_kg, 0)))::DOUBLE AS assortment_kg
FROM pairs GROUP BY place, month_start HAVING count(kg) > 0 AND count(old_kg) > 0
