SELECT seller_id, date_trunc('month', shipping_limit_date)::DATE AS due_month, count(*) AS items_due,
       count(*) FILTER (order_delivered_carrier_date <= shipping_limit_date) AS on_time,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late,
       count(*) FILTER (order_delivered_carrier_date IS NULL) AS not_handed_over,
       avg(date_diff('second', shipping_limit_date, order_delivered_carrier_date))
           FILTER (order_delivered_carrier_date > shipping_limit_date) / 3600 AS avg_hours_late
FROM current_order_item JOIN current_order USING (order_id)
WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
  AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY seller_id, due_month
