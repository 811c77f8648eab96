WITH items AS (
    SELECT price, freight_value,
           2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
                                + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2)) AS km
    FROM current_order_item
    LEFT JOIN current_order USING (order_id)
    LEFT JOIN current_customer USING (customer_id)
    LEFT JOIN current_seller USING (seller_id)
    LEFT JOIN zip_positions a ON a.zip = customer_zip_code_prefix
    LEFT JOIN zip_positions b ON b.zip = seller_zip_code_prefix
    WHERE price >= 0 AND freight_value >= 0
)
SELECT coalesce(floor(km / 250) * 250, -1)::INT AS band_km, count(*) AS item_count, avg(km) AS avg_km,
       avg(freight_value)::DOUBLE AS avg_freight,
       sum(freight_value)::DOUBLE / nullif(sum(price), 0)::DOUBLE AS freight_ratio
FROM items
GROUP BY ALL
