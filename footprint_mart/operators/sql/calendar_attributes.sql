SELECT DISTINCT full_date, year(full_date)::INT AS year, month(full_date)::INT AS month,
    quarter(full_date)::INT AS quarter, dayname(full_date) AS day_of_week
FROM dated_sales
