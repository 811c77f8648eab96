WITH steps AS (
    SELECT order_purchase_timestamp AS purchased, unnest(['approval', 'handover', 'delivery']) AS step,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date]) AS started,
           unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]) AS ended
    FROM current_order
    WHERE purchased IS NOT NULL
)
SELECT date_trunc('month', purchased)::DATE AS purchase_month, step, count(*) AS order_count,
       count(ended) AS reached, count(*) FILTER (ended < started) AS out_of_sequence,
       avg(date_diff('second', started, ended)) FILTER (ended >= started) / 3600 AS avg_hours
FROM steps
GROUP BY ALL
