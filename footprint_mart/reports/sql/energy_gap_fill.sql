WITH days AS (
    SELECT warehouse_name,
        unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY warehouse_name
)
SELECT d.warehouse_name, day AS full_date,
    a.energy_kwh + if(day = a.full_date, 0,
        (b.energy_kwh - a.energy_kwh) * (day - a.full_date) / (b.full_date - a.full_date)) AS energy_kwh,
    day <> a.full_date AS estimated
FROM days d
ASOF JOIN readings a ON a.warehouse_name = d.warehouse_name AND a.full_date <= day
ASOF JOIN readings b ON b.warehouse_name = d.warehouse_name AND b.full_date >= day
