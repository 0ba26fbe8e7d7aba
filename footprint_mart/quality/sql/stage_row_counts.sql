SELECT (SELECT count(*) FROM sales) AS sales_rows,
    (SELECT count(*) FROM energy) AS energy_rows,
    (SELECT count(*) FROM waste) AS waste_rows,
    (SELECT count(*) FROM sales WHERE full_date IS NULL)
        + (SELECT count(*) FROM energy WHERE full_date IS NULL)
        + (SELECT count(*) FROM waste WHERE full_date IS NULL) AS undated_rows,
    (SELECT count(*) FROM dated_waste WHERE waste_kg < 0) AS waste_negative,
    (SELECT count(*) FROM dated_waste WHERE waste_kg IS NULL) AS waste_missing,
    (SELECT count(*) FROM kept_waste) AS waste_kept,
    (SELECT count(fill) FROM kept_waste WHERE co2_kg IS NULL) AS co2_imputed,
    count(*) AS merged_rows,
    count(*) FILTER (waste_kg IS NULL) AS without_waste,
    count(*) FILTER (NOT has_energy) AS without_energy
FROM merged
