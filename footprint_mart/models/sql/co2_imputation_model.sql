-- predicted_co2_kg is left out: it is tested by its error on the held-out rows.
WITH reports AS (
    SELECT full_date, wh_name, prod_name, category, waste_kg, co2_kg,
        CASE WHEN co2_kg IS NULL THEN 'missing' WHEN day(full_date) % 5 = 0 THEN 'test'
            ELSE 'train' END AS role
    FROM kept_waste
), training AS (
    SELECT * FROM reports WHERE role = 'train'
)
SELECT reports.*, coalesce(middle, (SELECT median(co2_kg) FROM training)) AS baseline_co2_kg
FROM reports LEFT JOIN (SELECT category, median(co2_kg) AS middle FROM training GROUP BY ALL) USING (category)
WHERE role <> 'train'
