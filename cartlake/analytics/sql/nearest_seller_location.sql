WITH homes AS (
    SELECT zip, lat, lng, count(*) AS customer_count
    FROM current_customer JOIN zip_positions ON zip = customer_zip_code_prefix GROUP BY ALL
), shops AS (
    SELECT zip, lat, lng, count(*) AS seller_count
    FROM current_seller JOIN zip_positions ON zip = seller_zip_code_prefix GROUP BY ALL
)
SELECT a.zip AS customer_zip, b.zip AS seller_zip,
       2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
                            + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2)) AS distance_km,
       customer_count, seller_count
FROM homes a, shops b
QUALIFY row_number() OVER (PARTITION BY a.zip ORDER BY distance_km, b.zip) = 1
