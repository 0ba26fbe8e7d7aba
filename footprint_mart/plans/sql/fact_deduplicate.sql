SELECT *, count(*) OVER (PARTITION BY date_id, location_id, product_id) - 1 AS copies_removed
FROM fact_daily WHERE date_id IS NOT NULL AND location_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date_id, location_id, product_id ORDER BY created_at DESC NULLS LAST, fact_id DESC) = 1
UNION ALL
SELECT *, 0 FROM fact_daily WHERE date_id IS NULL OR location_id IS NULL OR product_id IS NULL
