WITH log AS (
    SELECT *, run_time::DATE AS run_date,
        count(*) OVER (PARTITION BY source, run_time::DATE, status, message) AS occurrences
    FROM etl_log
), days AS (
    SELECT source, run_date, count(*) AS runs,
        count(*) FILTER (status = 'SUCCESS') AS succeeded,
        count(*) FILTER (status = 'FAILED') AS failed,
        coalesce(sum(records_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_processed,
        coalesce(sum(records_failed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_failed,
        first(message ORDER BY occurrences DESC, message)
            FILTER (status = 'FAILED' AND message IS NOT NULL) AS top_error
    FROM log GROUP BY source, run_date
)
SELECT * EXCLUDE (top_error), records_failed / nullif(records_processed, 0) AS anomaly_rate, top_error
FROM days
