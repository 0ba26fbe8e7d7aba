SELECT warehouse_name, sum(revenue)::DECIMAL(22, 2) AS revenue FROM star GROUP BY ALL
