SELECT full_date, wh_name, prod_name, category, waste_kg, coalesce(co2_kg, fill) AS co2_kg,
    kept_waste.co2_kg IS NULL AND fill IS NOT NULL AS imputed
FROM kept_waste
