-- Builds valid_docs, their doc_fields, and the typed doc_rows of the accepted ones.
valid_docs AS (
    SELECT * FROM lake_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), doc_fields AS (
    SELECT doc_id, feed, name, json_extract_string(body, '/' || name) AS written,
        CASE WHEN json_type(body, '/' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN if(regexp_full_match(written, '-?\d+'), 'integer', 'float')
            ELSE replace(lower(json_type(body, '/' || name)), 'varchar', 'string') END AS json_type,
        CASE feed
            WHEN 'sales' THEN name IN ('date', 'warehouse_id', 'warehouse_name', 'product_id',
                'product_name', 'units_sold', 'revenue')
            WHEN 'energy' THEN name IN ('report_date', 'location', 'city', 'energy_kwh', 'solar_pct', 'notes')
            WHEN 'waste' THEN name IN ('trans_date', 'wh_name', 'prod_name', 'category', 'waste_kg', 'co2_kg')
            ELSE false END AS expected
    FROM (SELECT *, unnest(json_keys(body)) AS name FROM valid_docs)
), doc_cells AS (
    SELECT doc_id, name, nullif(written, 'NaN') AS text, try_cast(text AS DOUBLE) AS amount,
        json_type IN ('integer', 'float')
            OR (json_type = 'string' AND regexp_full_match(text, '[+-]?\d+(\.\d+)?')) AS is_number,
        text IS NOT NULL AND CASE
            WHEN name IN ('warehouse_id', 'product_id')
                THEN is_number AND amount = floor(amount) AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN name = 'units_sold'
                THEN is_number AND amount = floor(amount) AND try_cast(text AS INT) IS NOT NULL
            WHEN name IN ('revenue', 'energy_kwh', 'solar_pct', 'waste_kg', 'co2_kg')
                THEN is_number AND isfinite(amount)
            ELSE json_type IN ('string', 'integer') END IS NOT TRUE AS is_bad
    FROM doc_fields WHERE expected
), doc_rows AS (
    SELECT doc_id, feed,
        -- include sources/feed_columns
    FROM valid_docs LEFT JOIN doc_cells USING (doc_id)
    WHERE feed IN ('sales', 'energy', 'waste')
    GROUP BY doc_id, feed HAVING bool_or(is_bad) IS NOT TRUE
)
