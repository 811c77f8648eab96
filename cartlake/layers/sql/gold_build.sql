WITH runs AS (
    SELECT ingestion_date,
           unnest(['dim_location', 'dim_time', 'dim_product', 'dim_customer', 'dim_seller', 'fact_order'])
               AS table_name
    FROM batch_dates
)
SELECT ingestion_date, table_name, count(key) AS row_count, count(DISTINCT key) AS key_count
FROM runs LEFT JOIN gold_rows USING (ingestion_date, table_name)
GROUP BY ALL
