SELECT warehouse_name, full_date, energy_kwh, solar_pct, received_at,
    count(*) OVER (PARTITION BY warehouse_name, full_date) AS versions
FROM dated_energy WHERE warehouse_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY warehouse_name, full_date
    ORDER BY received_at DESC, energy_kwh DESC NULLS LAST, solar_pct DESC NULLS LAST) = 1
