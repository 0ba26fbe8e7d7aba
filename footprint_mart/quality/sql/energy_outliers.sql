WITH centred AS (
    SELECT warehouse_name, full_date, energy_kwh,
        median(energy_kwh) OVER (PARTITION BY warehouse_name) AS median_kwh
    FROM dated_energy WHERE warehouse_name IS NOT NULL AND energy_kwh IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY warehouse_name) >= 10
), scaled AS (
    SELECT *, median(abs(energy_kwh - median_kwh)) OVER (PARTITION BY warehouse_name) AS mad_kwh
    FROM centred
)
SELECT *, (energy_kwh - median_kwh) / (1.4826 * mad_kwh) AS score
FROM scaled WHERE mad_kwh > 0 AND abs(score) > 3.5
