WITH orders AS (
    SELECT * FROM final_fact
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST, order_item_id) = 1
)
SELECT order_date_key // 100 AS order_month, payment_type, count(*) AS order_count,
       count(payment_value) AS paid_orders, coalesce(sum(payment_value), 0)::DOUBLE AS payment_total,
       avg(payment_installments) AS avg_installments
FROM orders
GROUP BY ALL
