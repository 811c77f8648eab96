-- A load cannot leave null, repeated or dangling keys, so overlong text is all that may be found.
WITH all_rows AS (
    SELECT 'dim_location' AS table_name, * FROM warehouse_dim_location
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM warehouse_dim_product
    UNION ALL BY NAME SELECT 'dim_customer' AS table_name, * FROM warehouse_dim_customer
    UNION ALL BY NAME SELECT 'dim_seller' AS table_name, * FROM warehouse_dim_seller
    UNION ALL BY NAME SELECT 'fact_order' AS table_name, order_id, payment_type, order_status FROM final_fact
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM all_rows)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name, 'too_long' AS rule, count(*) AS violations
FROM cells JOIN declared_lengths USING (column_name)
WHERE length(cell) > longest
GROUP BY ALL
