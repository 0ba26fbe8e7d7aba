WITH
-- include sources/csv_line_steps
, per_file AS (
    SELECT file_name, feed, column_name, count(text) AS filled, count(*) - count(text) AS missing,
        CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '[+-]?\d+'))
                AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
    FROM (
        SELECT file_name, feed, unnest(header) AS column_name, unnest(fields) AS text
        FROM csv_records WHERE len(fields) = len(header))
    GROUP BY file_name, feed, column_name
)
SELECT feed, column_name, inferred_type, count(*) AS files, sum(filled)::BIGINT AS value_count,
    sum(missing)::BIGINT AS missing_count
FROM (
    SELECT * FROM per_file
    UNION ALL
    SELECT DISTINCT file_name, feed, unnest(fields), 0, 0, 'empty'
    FROM split_lines ANTI JOIN per_file USING (file_name, feed) WHERE line_no = 1)
GROUP BY ALL
