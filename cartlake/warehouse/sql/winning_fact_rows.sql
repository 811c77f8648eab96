SELECT *
FROM judged_fact_rows
WHERE NOT (null_item_id OR unknown_customer OR unknown_product OR unknown_seller)
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, order_id, order_item_id
    ORDER BY customer_id, seller_id, product_id, customer_zip_code_prefix, seller_zip_code_prefix,
             order_date_key, approved_date_key, delivered_date_key, price, freight_value,
             payment_type, payment_installments, payment_value, review_score, order_status) = 1
