-- Compares every lost name with every known one, edit by edit.
WITH reports AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number FROM (
        SELECT 'waste' AS feed, full_date, warehouse_name, product_name, waste_kg, co2_kg FROM kept_waste
        UNION ALL BY NAME
        SELECT 'energy' AS feed, full_date, warehouse_name, energy_kwh FROM dated_energy)
), sold AS (
    SELECT 'waste' AS feed, full_date, warehouse_name, warehouse_id, product_name, product_id FROM dated_sales
    UNION BY NAME
    SELECT 'energy' AS feed, full_date, warehouse_name, warehouse_id FROM dated_sales
), met AS (
    SELECT s.*, number FROM sold s LEFT JOIN reports r ON s.feed = r.feed AND s.full_date = r.full_date
        AND s.warehouse_name IS NOT DISTINCT FROM r.warehouse_name
        AND s.product_name IS NOT DISTINCT FROM r.product_name
), lost AS (
    SELECT * FROM reports ANTI JOIN met USING (number)
), forms AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '[\s\pZ]+', ' ', 'g')) AS form FROM (
        SELECT 'warehouse' AS kind, warehouse_name AS name, NULL AS id FROM lost
        UNION SELECT 'product', product_name, NULL FROM lost
        UNION SELECT 'warehouse', warehouse_name, warehouse_id FROM sold WHERE warehouse_id IS NOT NULL
        UNION SELECT 'product', product_name, product_id FROM sold WHERE product_id IS NOT NULL)
), stands_for AS (
    SELECT DISTINCT a.kind, a.name, b.id
    FROM forms a JOIN forms b ON a.kind = b.kind AND a.id IS NULL AND b.id IS NOT NULL
        AND abs(length(a.form) - length(b.form)) <= 1
    WHERE list_bool_or([left(a.form, i) = left(b.form, i) AND (
            substr(a.form, i + 2) = substr(b.form, i + 2)
            OR substr(a.form, i + 1) = substr(b.form, i + 2)
            OR substr(a.form, i + 2) = substr(b.form, i + 1))
        FOR i IN range(length(a.form) + 1)])
    QUALIFY a.form = b.form OR NOT bool_or(a.form = b.form) OVER (PARTITION BY a.kind, a.name)
), candidates AS (
    SELECT l.number, m.warehouse_id, m.product_id, count(m.number) > 0 AS covered,
        count(*) OVER (PARTITION BY l.number) AS choices
    FROM lost l
    JOIN stands_for w ON w.kind = 'warehouse' AND w.name = l.warehouse_name
    LEFT JOIN stands_for p ON p.kind = 'product' AND p.name = l.product_name
    JOIN met m ON m.feed = l.feed AND m.full_date = l.full_date AND m.warehouse_id = w.id
    WHERE l.feed = 'energy' OR m.product_id = p.id
    GROUP BY l.number, m.warehouse_id, m.product_id
)
SELECT feed, full_date, warehouse_name, product_name, waste_kg, co2_kg, energy_kwh, warehouse_id, product_id,
    CASE WHEN covered THEN 'covered' WHEN NOT covered THEN 'recovered'
        WHEN number IN (SELECT number FROM candidates) THEN 'ambiguous' ELSE 'no_sale' END AS status
FROM lost LEFT JOIN (SELECT * FROM candidates WHERE choices = 1) USING (number)
