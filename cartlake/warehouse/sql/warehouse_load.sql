WITH offered AS (
    SELECT * FROM gold_rows WHERE table_name != 'fact_order'
    UNION ALL
    SELECT ingestion_date, 'fact_order', to_json((order_id, order_item_id))::VARCHAR,
           to_json((customer_zip, seller_zip, price, freight_value, payment_value, review_score,
                    order_status))::VARCHAR
    FROM winning_fact_rows
), events AS (
    SELECT ingestion_date, table_name,
           CASE lag(content) OVER (PARTITION BY table_name, key ORDER BY ingestion_date) = content
                WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS event
    FROM offered
    UNION ALL SELECT ingestion_date, 'fact_order', 'rejected' FROM warehouse_fact_rejects
), counted AS (
    SELECT ingestion_date, table_name, row_count AS input_rows,
           count(*) FILTER (event = 'rejected') AS rejected, count(*) FILTER (event = 'inserted') AS inserted,
           count(*) FILTER (event = 'updated') AS updated, count(*) FILTER (event = 'unchanged') AS unchanged
    FROM gold_build LEFT JOIN events USING (ingestion_date, table_name)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY table_name ORDER BY ingestion_date))::BIGINT AS total_rows
FROM counted
