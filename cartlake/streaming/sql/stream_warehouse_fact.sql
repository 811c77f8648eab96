SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_date_key, price::DOUBLE AS price,
       freight_value::DOUBLE AS freight_value, order_status, first_loaded, last_loaded
FROM final_fact
