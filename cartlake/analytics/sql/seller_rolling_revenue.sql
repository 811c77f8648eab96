WITH items AS (
    SELECT seller_id, order_id, order_purchase_timestamp::DATE AS day, price
    FROM current_order_item JOIN current_order USING (order_id)
    WHERE seller_id IS NOT NULL AND price >= 0 AND order_purchase_timestamp IS NOT NULL
)
SELECT seller_id, purchase_date, (sum(price) FILTER (day = purchase_date))::DOUBLE AS revenue,
       (sum(price) FILTER (purchase_date - day < 7))::DOUBLE AS revenue_7d,
       (sum(price) FILTER (purchase_date - day < 28))::DOUBLE AS revenue_28d,
       sum(price)::DOUBLE AS revenue_to_date,
       count(DISTINCT order_id) FILTER (purchase_date - day < 28) AS orders_28d
FROM (SELECT DISTINCT seller_id, day AS purchase_date FROM items) JOIN items USING (seller_id)
WHERE day <= purchase_date
GROUP BY seller_id, purchase_date
