WITH kept AS (
    SELECT *, if(solar_pct BETWEEN 0 AND 100, solar_pct, NULL) AS percent
    FROM dated_energy WHERE warehouse_name IS NOT NULL AND energy_kwh >= 0
    QUALIFY row_number() OVER (PARTITION BY full_date, warehouse_name
        ORDER BY received_at DESC, energy_kwh DESC, percent DESC NULLS LAST) = 1
)
SELECT coalesce(region, 'Unknown') AS region, date_trunc('month', full_date)::DATE AS month_start,
    count(*) AS readings, sum(kept.energy_kwh) AS energy_kwh,
    coalesce(sum(kept.energy_kwh) FILTER (percent IS NOT NULL), 0) AS rated_kwh,
    coalesce(sum(kept.energy_kwh * percent / 100), 0) AS solar_kwh,
    solar_kwh / nullif(rated_kwh, 0) AS solar_share
FROM kept LEFT JOIN site_lookup USING (warehouse_name) GROUP BY 1, 2
