SELECT trans_date, wh_name, prod_name, category, waste_kg, co2_kg FROM waste WHERE waste_kg < 0
