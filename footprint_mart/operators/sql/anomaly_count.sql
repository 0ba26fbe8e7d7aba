SELECT count(*) AS records_failed FROM dated_waste WHERE waste_kg < 0
