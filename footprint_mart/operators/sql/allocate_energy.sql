SELECT * REPLACE (round_even(energy_kwh / 5, 4) AS energy_kwh) FROM (
    -- include operators/join_energy
)
