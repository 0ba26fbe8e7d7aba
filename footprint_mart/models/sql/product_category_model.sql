-- predicted_category is left out: it is tested by its accuracy on the held-out products.
SELECT product_id, product_name, category,
    if(coalesce(category, 'NaN') = 'NaN', 'missing', 'test') AS role
FROM dim_product WHERE role = 'missing' OR product_id % 5 = 0
