SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date), *, true
FROM (
    -- include operators/calendar_attributes
) ANTI JOIN dim_date USING (full_date)
