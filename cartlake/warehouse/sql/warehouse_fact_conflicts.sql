SELECT ingestion_date, order_id, order_item_id,
       count(DISTINCT (offer.seller_id, offer.product_id, offer.price, offer.freight_value)) AS versions,
       min(kept.price)::DOUBLE AS kept_price,
       min(offer.price)::DOUBLE AS lowest_price, max(offer.price)::DOUBLE AS highest_price
FROM judged_fact_rows offer JOIN winning_fact_rows kept USING (ingestion_date, order_id, order_item_id)
WHERE NOT (offer.unknown_customer OR offer.unknown_product OR offer.unknown_seller)
GROUP BY ingestion_date, order_id, order_item_id
HAVING versions > 1
