-- The fact as it stands after the load of each date, as_of.
SELECT d.ingestion_date AS as_of, order_id, order_item_id,
       first(customer_id ORDER BY w.ingestion_date) AS customer_id,
       first(order_date_key ORDER BY w.ingestion_date) AS order_date_key,
       last(price ORDER BY w.ingestion_date) AS price,
       last(freight_value ORDER BY w.ingestion_date) AS freight_value,
       last(review_score ORDER BY w.ingestion_date) AS review_score,
       last(order_status ORDER BY w.ingestion_date) AS order_status
FROM batch_dates d JOIN winning_fact_rows w ON w.ingestion_date <= d.ingestion_date
GROUP BY d.ingestion_date, order_id, order_item_id
