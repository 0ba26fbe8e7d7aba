WITH winners AS (
    SELECT prod_name, category AS elected, count(*) AS votes FROM waste WHERE category <> 'NaN'
    GROUP BY prod_name, category
    QUALIFY row_number() OVER (PARTITION BY prod_name ORDER BY votes DESC, category) = 1
)
SELECT product_id, product_name, category AS old_category, coalesce(elected, category) AS category,
    votes, votes IS NOT NULL AS repaired
FROM dim_product LEFT JOIN winners ON product_name = prod_name AND coalesce(category, 'NaN') = 'NaN'
