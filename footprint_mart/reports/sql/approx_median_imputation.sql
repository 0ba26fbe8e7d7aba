-- fill_co2_kg is left out: it is an estimate.
SELECT category, count(co2_kg) AS known_rows, count(*) - count(co2_kg) AS missing_rows
FROM kept_waste WHERE category IS NOT NULL GROUP BY ALL
