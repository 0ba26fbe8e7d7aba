-- Compares every unlisted name with every listed one, edit by edit.
WITH raw AS (
    SELECT raw_name, count(*) AS row_count FROM (
        SELECT warehouse_name AS raw_name FROM sales
        UNION ALL SELECT warehouse_name FROM energy
        UNION ALL SELECT warehouse_name FROM waste)
    WHERE raw_name IS NOT NULL AND raw_name NOT IN (SELECT warehouse_name FROM site_lookup)
    GROUP BY ALL
), forms AS (
    SELECT name, listed, trim(regexp_replace(lower(nfc_normalize(name)), '[\s\pZ]+', ' ', 'g')) AS form
    FROM (SELECT raw_name AS name, false AS listed FROM raw
        UNION ALL SELECT warehouse_name, true FROM site_lookup)
), near AS (
    SELECT a.name AS raw_name, b.name AS matched_name, (a.form <> b.form)::INT AS distance
    FROM forms a JOIN forms b ON NOT a.listed AND b.listed AND abs(length(a.form) - length(b.form)) <= 1
    WHERE list_bool_or([left(a.form, i) = left(b.form, i) AND (
            substr(a.form, i + 2) = substr(b.form, i + 2)
            OR substr(a.form, i + 1) = substr(b.form, i + 2)
            OR substr(a.form, i + 2) = substr(b.form, i + 1))
        FOR i IN range(length(a.form) + 1)])
    QUALIFY distance = min(distance) OVER (PARTITION BY a.name)
)
SELECT raw_name, row_count, min(matched_name) AS matched_name, min(distance) AS distance,
    count(distance) AS candidates
FROM raw LEFT JOIN near USING (raw_name) GROUP BY ALL
