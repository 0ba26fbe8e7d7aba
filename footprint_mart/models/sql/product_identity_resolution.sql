WITH RECURSIVE pairs AS (
    SELECT product_id, product_name FROM sales WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    UNION SELECT product_id, product_name FROM dim_product
), reach AS (
    SELECT product_id, product_id AS reached FROM pairs
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN pairs a ON a.product_id = reached JOIN pairs b ON b.product_name = a.product_name
)
SELECT reach.product_id, min(reached) AS canonical_id, count(DISTINCT reached) AS group_ids,
    count(DISTINCT product_name) AS group_names
FROM reach JOIN pairs ON pairs.product_id = reached GROUP BY reach.product_id
