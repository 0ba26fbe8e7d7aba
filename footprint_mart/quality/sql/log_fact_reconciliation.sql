SELECT run_time, sum(processed)::BIGINT AS logged, count(fact_id) AS stored,
    CASE WHEN logged IS NULL THEN 'unlogged' WHEN stored = logged THEN 'match'
        WHEN stored < logged THEN 'facts_missing' ELSE 'facts_extra' END AS outcome
FROM (
    SELECT run_time, coalesce(records_processed, 0) AS processed FROM etl_log WHERE status = 'SUCCESS'
    UNION ALL BY NAME SELECT created_at AS run_time, fact_id FROM fact_daily)
WHERE run_time IS NOT NULL GROUP BY run_time
