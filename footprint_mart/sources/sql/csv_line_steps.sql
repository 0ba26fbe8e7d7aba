-- Builds csv_records (fields beside their header) and csv_rows (typed, with a reason if bad).
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM csv_lines WHERE line_text <> ''
), csv_records AS (
    SELECT l.file_name, l.line_no, l.feed, l.line_text, h.fields AS header,
        [CASE WHEN f NOT IN ('', 'NA', 'null', 'None', 'NaN') THEN f END FOR f IN l.fields] AS fields,
        string_split(CASE l.feed
            WHEN 'sales' THEN 'date warehouse_id warehouse_name product_id product_name units_sold revenue'
            WHEN 'energy' THEN 'report_date location city energy_kwh solar_pct notes'
            WHEN 'waste' THEN 'trans_date wh_name prod_name category waste_kg co2_kg' END, ' ') AS wanted
    FROM split_lines l
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) h USING (file_name)
    WHERE l.line_no <> 1 AND l.line_text IS DISTINCT FROM h.line_text
), csv_cells AS (
    SELECT file_name, line_no, name, fields[list_position(header, name)] AS text,
        text IS NOT NULL AND CASE
            WHEN name IN ('warehouse_id', 'product_id')
                THEN NOT regexp_full_match(text, '[+-]?\d+(\.0+)?') OR try_cast(text AS BIGINT) IS NULL
            WHEN name = 'units_sold'
                THEN NOT regexp_full_match(text, '[+-]?\d+(\.0+)?') OR try_cast(text AS INT) IS NULL
            WHEN name IN ('revenue', 'energy_kwh', 'solar_pct', 'waste_kg', 'co2_kg')
                THEN NOT regexp_full_match(text, '[+-]?\d+(\.\d+)?')
                    OR isfinite(try_cast(text AS DOUBLE)) IS NOT TRUE
            ELSE false END AS is_bad
    FROM (SELECT *, unnest(wanted) AS name FROM csv_records)
), csv_rows AS (
    SELECT file_name, line_no, feed, line_text,
        CASE WHEN list_has_all(header, wanted) IS NOT TRUE THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quote'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN bool_or(is_bad) THEN 'bad_number' END AS reason,
        -- include sources/feed_columns
    FROM csv_records LEFT JOIN csv_cells USING (file_name, line_no)
    GROUP BY file_name, line_no, feed, line_text, header, wanted, fields
)
