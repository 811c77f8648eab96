WITH spans AS (
    SELECT seller_id, order_approved_at::DATE AS opens, order_delivered_carrier_date::DATE AS closes
    FROM order_shipments JOIN current_order USING (order_id)
    WHERE opens IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND (closes IS NULL OR closes >= opens)
), days AS (
    SELECT seller_id, opens AS event_date FROM spans
    UNION SELECT seller_id, closes FROM spans WHERE closes IS NOT NULL
)
SELECT seller_id, event_date, count(*) FILTER (opens = event_date) AS opened,
       count(*) FILTER (closes = event_date) AS closed,
       count(*) FILTER (opens <= event_date AND (closes IS NULL OR closes > event_date)) AS backlog
FROM days JOIN spans USING (seller_id)
GROUP BY seller_id, event_date
