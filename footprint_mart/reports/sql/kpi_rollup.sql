SELECT place_level, time_level, if(place_level = 'all', NULL, region) AS region,
    if(place_level = 'warehouse', warehouse_name, NULL) AS warehouse_name,
    date_trunc(nullif(time_level, 'all'), full_date)::DATE AS period_start, count(*) AS facts,
    sum(units_sold)::BIGINT AS units_sold, sum(revenue)::DECIMAL(22, 2) AS revenue,
    sum(co2_kg)::DECIMAL(20, 4) AS co2_kg, sum(energy_kwh)::DECIMAL(20, 4) AS energy_kwh,
    sum(waste_kg)::DECIMAL(20, 4) AS waste_kg
FROM (
    SELECT *, unnest(['all', 'year', 'quarter', 'month']) AS time_level
    FROM (SELECT *, unnest(['all', 'region', 'warehouse']) AS place_level FROM star))
GROUP BY ALL
