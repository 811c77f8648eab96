WITH all_rows AS (
    SELECT 'dim_location' AS table_name, * FROM gold_dim_location
    UNION ALL BY NAME SELECT 'dim_time' AS table_name, * FROM gold_dim_time
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM gold_dim_product
    UNION ALL BY NAME SELECT 'dim_customer' AS table_name, * FROM gold_dim_customer
    UNION ALL BY NAME SELECT 'dim_seller' AS table_name, * FROM gold_dim_seller
    UNION ALL BY NAME SELECT 'fact_order' AS table_name, * FROM fact_per_batch
), cells AS (
    UNPIVOT (SELECT ingestion_date, COLUMNS(* EXCLUDE (ingestion_date))::VARCHAR FROM all_rows)
    ON COLUMNS(* EXCLUDE (ingestion_date, table_name)) INTO NAME column_name VALUE cell
), offences AS (
    SELECT ingestion_date, table_name, column_name, 'too_long' AS rule
    FROM cells JOIN declared_lengths USING (column_name)
    WHERE length(cell) > longest
    UNION ALL
    SELECT ingestion_date, 'fact_order', 'order_item_id', 'null'
    FROM fact_per_batch WHERE order_item_id IS NULL
    UNION ALL
    SELECT ingestion_date, 'fact_order', 'order_item_id', 'duplicate'
    FROM fact_per_batch
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_date, order_id, order_item_id) > 1
    UNION ALL
    SELECT ingestion_date, table_name, column_name, 'orphan'
    FROM cells c
    WHERE table_name = 'fact_order'
      AND (column_name IN ('customer_id', 'product_id', 'seller_id') OR column_name LIKE '%date_key')
      AND NOT EXISTS (
          FROM gold_rows d
          WHERE d.key = c.cell AND d.ingestion_date <= c.ingestion_date
            AND d.table_name = if(column_name LIKE '%date_key', 'dim_time', 'dim_' || column_name[:-4]))
)
SELECT *, count(*) AS violations FROM offences GROUP BY ALL
