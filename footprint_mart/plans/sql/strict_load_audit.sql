-- message is left out: a failed run may give any error text.
WITH run_sales AS (SELECT *, date_trunc('month', received_at)::DATE AS run FROM sales),
run_energy AS (SELECT *, date_trunc('month', received_at)::DATE AS run FROM energy),
run_waste AS (SELECT *, date_trunc('month', received_at)::DATE AS run FROM waste),
-- include plans/load_steps
, runs AS (
    SELECT run, NOT bool_or(is_bad) AS ok, sum(facts) AS facts, sum(negative) AS negative FROM (
        SELECT run, reason IS NOT NULL AS is_bad, 1 AS facts, 0 AS negative FROM joined_rows
        UNION ALL SELECT run, full_date IS NULL, 0, 0 FROM run_sales
        UNION ALL SELECT run, full_date IS NULL, 0, 0 FROM run_energy
        UNION ALL SELECT run, full_date IS NULL, 0, if(waste_kg < 0, 1, 0) FROM run_waste)
    GROUP BY run
)
SELECT run AS delivery_month, 'all_sources' AS source, if(ok, 'SUCCESS', 'FAILED') AS status,
    if(ok, facts, 0)::BIGINT AS records_processed, if(ok, negative, 0)::BIGINT AS records_failed,
    (sum(if(ok, facts, 0)) OVER (ORDER BY run))::BIGINT AS facts_after
FROM runs
