SELECT ingestion_date, order_id, order_item_id, customer_id, product_id, seller_id, price::DOUBLE AS price,
       null_item_id, unknown_customer, unknown_product, unknown_seller
FROM judged_fact_rows
WHERE null_item_id OR unknown_customer OR unknown_product OR unknown_seller
