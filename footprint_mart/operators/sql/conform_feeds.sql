SELECT * EXCLUDE (fill, has_energy)
    REPLACE (coalesce(co2_kg, fill) AS co2_kg, round_even(energy_kwh / 5, 4) AS energy_kwh)
FROM merged
