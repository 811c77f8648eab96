WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingestion_date) AS from_first,
           row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingestion_date DESC) AS from_last
    FROM winning_fact_rows
)
SELECT order_id, order_item_id, a.customer_id, a.product_id, a.seller_id, z.customer_zip, z.seller_zip,
       a.order_date_key, a.approved_date_key, a.delivered_date_key, z.price, z.freight_value,
       a.payment_type, a.payment_installments, z.payment_value, z.review_score, z.order_status,
       a.ingestion_date AS first_loaded, z.ingestion_date AS last_loaded
FROM numbered a JOIN numbered z USING (order_id, order_item_id)
WHERE a.from_first = 1 AND z.from_last = 1
