SELECT full_date, wh_name, prod_name, category, waste_kg, co2_kg, waste_kg * factor AS expected_co2_kg,
    CASE WHEN factor IS NULL THEN 'no_factor'
        WHEN co2_kg IS NULL THEN 'not_reported'
        WHEN co2_kg < 0.8 * expected_co2_kg - 1e-9 THEN 'low'
        WHEN co2_kg > 1.2 * expected_co2_kg + 1e-9 THEN 'high'
        ELSE 'ok' END AS status
FROM kept_waste LEFT JOIN emission_factors USING (category)
