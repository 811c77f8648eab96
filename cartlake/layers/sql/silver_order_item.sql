SELECT ingestion_date, order_id, delivered.order_item_id AS order_item_id, product_id, seller_id,
       shipping_limit_date, price::DOUBLE AS price, freight_value::DOUBLE AS freight_value
FROM read_order_item
