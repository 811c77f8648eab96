WITH waiting AS (
    SELECT *, [(SELECT min(ingestion_date) FROM raw_customer d WHERE d.customer_id = r.customer_id),
               (SELECT min(ingestion_date) FROM raw_product d WHERE d.product_id = r.product_id),
               (SELECT min(ingestion_date) FROM raw_seller d WHERE d.seller_id = r.seller_id)] AS arrivals
    FROM warehouse_fact_rejects r
    WHERE NOT null_item_id
), items AS (
    SELECT order_id, order_item_id, min(ingestion_date) AS first_refused,
           min(list_max(arrivals)) FILTER (list_count(arrivals) = 3) AS ready_on
    FROM waiting
    GROUP BY ALL
)
SELECT items.*, (ready_on - first_refused)::INT AS wait_days,
       CASE WHEN first_loaded IS NOT NULL THEN 'loaded_anyway'
            WHEN ready_on IS NOT NULL THEN 'recovered' ELSE 'waiting' END AS outcome
FROM items LEFT JOIN final_fact USING (order_id, order_item_id)
