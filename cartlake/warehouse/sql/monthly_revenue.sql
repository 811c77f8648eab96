WITH items AS (
    SELECT *, strptime(printf('%08d', order_date_key), '%Y%m%d') AS day,
           ((price + freight_value) * 100)::BIGINT AS cents
    FROM final_fact
    WHERE order_status = 'delivered' AND order_date_key IS NOT NULL
)
SELECT year(day)::INT AS year, month(day)::INT AS month, monthname(day) AS month_name,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(cents) / 100 AS gross_revenue,
       (sum(cents) * 2 + count(*)) // (2 * count(*)) / 100 AS avg_order_value
FROM items
GROUP BY ALL
ORDER BY ALL
