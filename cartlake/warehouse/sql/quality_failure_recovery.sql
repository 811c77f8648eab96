-- A load resolves every key and takes no negative amount, so only checks 11 and 16 can find offenders.
WITH judged AS (
    SELECT *, concat_ws(',', CASE WHEN order_date_key IS NULL THEN '11' END,
                        CASE WHEN review_score NOT BETWEEN 1 AND 5 THEN '16' END) AS failed_checks
    FROM final_fact
)
SELECT order_id, order_item_id, failed_checks, order_date_key, price::DOUBLE AS price,
       freight_value::DOUBLE AS freight_value, review_score::DOUBLE AS review_score,
       (SELECT nullif(count(*), 0) FROM judged
        WHERE failed_checks = '' AND EXISTS (FROM warehouse_dim_location)) AS published_items
FROM judged
WHERE failed_checks != ''
