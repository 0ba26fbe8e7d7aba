SELECT trans_date, wh_name, prod_name, category, waste_kg, co2_kg,
    if(waste_kg IS NULL, 'missing', 'negative') AS reason
FROM waste WHERE waste_kg IS NULL OR waste_kg < 0
