WITH parcels AS (
    SELECT seller_state, customer_state,
           (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM order_shipments
    JOIN current_order USING (order_id)
    LEFT JOIN current_customer USING (customer_id)
    LEFT JOIN current_seller USING (seller_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp
      AND order_estimated_delivery_date IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS shipments, count(*) FILTER (late) AS late_shipments,
       avg(days) AS avg_days, list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days
FROM parcels
GROUP BY seller_state, customer_state
