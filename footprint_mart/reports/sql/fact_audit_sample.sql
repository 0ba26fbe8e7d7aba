-- fact_id and co2_kg are left out: which facts are drawn is a matter of chance.
SELECT region, category, count(*) OVER stratum AS stratum_facts,
    stratum_facts / least(stratum_facts, 50) AS weight
FROM fact_daily JOIN dim_location USING (location_id) JOIN products USING (product_id)
WINDOW stratum AS (PARTITION BY region, category)
QUALIFY row_number() OVER stratum <= 50
