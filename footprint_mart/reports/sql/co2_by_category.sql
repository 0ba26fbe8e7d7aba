SELECT *, (rank() OVER (ORDER BY co2_kg DESC NULLS LAST))::INT AS emitter_rank
FROM (SELECT category, sum(co2_kg)::DECIMAL(20, 4) AS co2_kg FROM star GROUP BY ALL)
