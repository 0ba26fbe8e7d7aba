-- One run over the whole feeds that never keeps waste rows without a weight.
run_sales AS (SELECT *, 1 AS run FROM sales),
run_energy AS (SELECT *, 1 AS run FROM energy),
run_waste AS (SELECT *, 1 AS run FROM waste WHERE waste_kg >= 0),
-- include plans/load_steps
