WITH headers AS (
    SELECT ingestion_date, order_id, count(customer_id) AS usable FROM raw_order GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id'
                   WHEN usable IS NULL THEN 'no_order'
                   WHEN usable = 0 THEN 'null_customer'
                   WHEN product_id IS NULL THEN 'null_product'
                   WHEN seller_id IS NULL THEN 'null_seller'
                   WHEN price IS NULL OR price < 0 THEN 'bad_price'
                   WHEN freight_value IS NULL OR freight_value < 0 THEN 'bad_freight'
                   ELSE 'kept' END AS outcome
    FROM typed_order_item LEFT JOIN headers USING (ingestion_date, order_id)
)
SELECT ingestion_date, outcome, count(*) AS item_rows, coalesce(sum(price), 0)::DOUBLE AS price_total,
       sum(CASE WHEN outcome = 'kept' THEN usable ELSE 0 END)::BIGINT AS fact_rows
FROM judged
GROUP BY ingestion_date, outcome
