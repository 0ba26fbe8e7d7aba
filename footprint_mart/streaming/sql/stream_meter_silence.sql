SELECT location AS warehouse_name, received_at AS last_seen_at,
    lead(received_at) OVER (PARTITION BY location ORDER BY received_at) AS resumed_at,
    (epoch_us(coalesce(resumed_at, latest)) - epoch_us(received_at)) / 3600e6 AS silent_hours
FROM (SELECT DISTINCT location, received_at, max(received_at) OVER () AS latest FROM energy_feed)
WHERE location IS NOT NULL QUALIFY silent_hours > 48
