SELECT ingestion_date, zip_code_prefix,
       first(city ORDER BY city, state) AS city, first(state ORDER BY city, state) AS state,
       round(avg(geolocation_lat)::DECIMAL(38, 11), 6)::DOUBLE AS avg_lat,
       round(avg(geolocation_lng)::DECIMAL(38, 11), 6)::DOUBLE AS avg_lng
FROM silver_geolocation
WHERE zip_code_prefix IS NOT NULL
GROUP BY ingestion_date, zip_code_prefix
