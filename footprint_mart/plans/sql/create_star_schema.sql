WITH counts AS (
    SELECT 'dim_location' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM dim_location
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM fact_daily
    UNION ALL BY NAME
    SELECT 'etl_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM etl_log
)
SELECT table_name, column_name, ordinal_position::INT AS position, row_count,
    row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
JOIN information_schema.columns USING (table_name, column_name)
