WITH metered AS (
    SELECT full_date, warehouse_name, energy_kwh FROM dated_energy
    WHERE warehouse_name IS NOT NULL AND energy_kwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY full_date, warehouse_name ORDER BY received_at DESC, energy_kwh DESC) = 1
), sold AS (
    SELECT full_date, warehouse_name, product_name, sum(if(units_sold > 0, units_sold, 0)) AS units
    FROM dated_sales WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT full_date, warehouse_name, product_name, energy_kwh / count(*) OVER site_day AS even_kwh,
    if(sum(units) OVER site_day > 0, energy_kwh * units / sum(units) OVER site_day, even_kwh)
        AS weighted_kwh
FROM metered LEFT JOIN sold USING (full_date, warehouse_name)
WINDOW site_day AS (PARTITION BY full_date, warehouse_name)
