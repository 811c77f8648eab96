SELECT year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
       count(DISTINCT order_id) AS total_orders, count(*) AS item_count,
       sum(price + freight_value)::DOUBLE AS gross_revenue
FROM current_order JOIN current_order_item USING (order_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND price >= 0 AND freight_value >= 0
GROUP BY ALL
