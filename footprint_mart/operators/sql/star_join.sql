SELECT * EXCLUDE (month_start) FROM star
