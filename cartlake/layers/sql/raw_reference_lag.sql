WITH children AS (
    SELECT 'item_order' AS link, 'order' AS parent, order_id AS id, ingestion_date FROM raw_order_item
    UNION ALL SELECT 'payment_order', 'order', order_id, ingestion_date FROM raw_order_payment
    UNION ALL SELECT 'review_order', 'order', order_id, ingestion_date FROM raw_order_review
    UNION ALL SELECT 'order_customer', 'customer', customer_id, ingestion_date FROM raw_order
    UNION ALL SELECT 'item_product', 'product', product_id, ingestion_date FROM raw_order_item
    UNION ALL SELECT 'item_seller', 'seller', seller_id, ingestion_date FROM raw_order_item
    UNION ALL SELECT 'customer_zip', 'zip', customer_zip_code_prefix, ingestion_date FROM raw_customer
    UNION ALL SELECT 'seller_zip', 'zip', seller_zip_code_prefix, ingestion_date FROM raw_seller
), parents AS (
    SELECT 'order' AS parent, order_id AS id, list(ingestion_date) AS dates FROM raw_order GROUP BY ALL
    UNION ALL SELECT 'customer', customer_id, list(ingestion_date) FROM raw_customer GROUP BY ALL
    UNION ALL SELECT 'product', product_id, list(ingestion_date) FROM raw_product GROUP BY ALL
    UNION ALL SELECT 'seller', seller_id, list(ingestion_date) FROM raw_seller GROUP BY ALL
    UNION ALL SELECT 'zip', geolocation_zip_code_prefix, list(DISTINCT ingestion_date)
              FROM raw_geolocation GROUP BY ALL
), judged AS (
    SELECT link, ingestion_date, list_min(dates) - ingestion_date AS wait,
           CASE WHEN id IS NULL THEN 'null' WHEN dates IS NULL THEN 'never'
                WHEN list_contains(dates, ingestion_date) THEN 'same'
                WHEN list_min(dates) < ingestion_date THEN 'earlier' ELSE 'later' END AS arrival
    FROM children LEFT JOIN parents USING (parent, id)
)
SELECT link, ingestion_date, count(*) AS child_rows,
       count(*) FILTER (arrival = 'null') AS null_reference, count(*) FILTER (arrival = 'same') AS same_batch,
       count(*) FILTER (arrival = 'earlier') AS earlier, count(*) FILTER (arrival = 'later') AS later,
       count(*) FILTER (arrival = 'never') AS never,
       (max(wait) FILTER (arrival = 'later'))::INT AS max_wait_days
FROM judged
GROUP BY link, ingestion_date
