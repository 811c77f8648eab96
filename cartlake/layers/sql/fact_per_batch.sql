SELECT ingestion_date, order_id, order_item_id, customer_id, seller_id, product_id,
       c.zip_code_prefix AS customer_zip_code_prefix, s.zip_code_prefix AS seller_zip_code_prefix,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS order_date_key,
       strftime(order_approved_at, '%Y%m%d')::INT AS approved_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivered_date_key,
       price, freight_value, payment_type, payment_installments, payment_value, review_score, order_status
FROM typed_order
JOIN typed_order_item USING (ingestion_date, order_id)
LEFT JOIN gold_dim_customer c USING (ingestion_date, customer_id)
LEFT JOIN gold_dim_seller s USING (ingestion_date, seller_id)
LEFT JOIN payments_per_order USING (ingestion_date, order_id)
LEFT JOIN reviews_per_order USING (ingestion_date, order_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
  AND price >= 0 AND freight_value >= 0
