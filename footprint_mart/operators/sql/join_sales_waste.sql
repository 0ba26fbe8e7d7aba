SELECT * EXCLUDE (fill) FROM sales_with_waste
