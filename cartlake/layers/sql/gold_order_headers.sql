SELECT ingestion_date, order_id, customer_id, zip_code_prefix AS customer_zip_code_prefix,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS order_date_key,
       strftime(order_approved_at, '%Y%m%d')::INT AS approved_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivered_date_key,
       order_status
FROM typed_order LEFT JOIN gold_dim_customer USING (ingestion_date, customer_id)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
