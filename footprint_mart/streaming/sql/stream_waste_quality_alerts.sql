SELECT wh_name, date_trunc('week', full_date)::DATE AS week_start, count(*) AS row_count,
    count(*) FILTER (waste_kg < 0) AS negative_rows,
    count(*) FILTER (waste_kg IS NULL) AS missing_waste_rows,
    count(*) FILTER (co2_kg IS NULL) AS missing_co2_rows,
    row_count >= 10 AND (negative_rows + missing_waste_rows) * 10 > row_count AS alert
FROM dated_waste GROUP BY wh_name, week_start
