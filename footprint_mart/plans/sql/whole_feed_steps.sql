-- One run over the whole feeds.
run_sales AS (SELECT *, 1 AS run FROM sales),
run_energy AS (SELECT *, 1 AS run FROM energy),
run_waste AS (SELECT *, 1 AS run FROM waste),
-- include plans/load_steps
