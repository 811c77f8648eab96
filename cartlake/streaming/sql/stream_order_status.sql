WITH reports AS (
    SELECT order_id, ingestion_date AS day, min(order_status) AS status
    FROM raw_order WHERE order_id IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER path > 1 AND lag(status) OVER path IS DISTINCT FROM status AS changed,
           min(day) FILTER (status = 'delivered') OVER path AS delivered_since
    FROM reports
    WINDOW path AS (PARTITION BY order_id ORDER BY day)
)
SELECT order_id, count(*)::INT AS reports, first(status ORDER BY day) AS first_status,
       last(status ORDER BY day) AS last_status, (count(*) FILTER (changed))::INT AS status_changes,
       min(delivered_since) AS delivered_on,
       bool_or(delivered_since IS NOT NULL AND status IS DISTINCT FROM 'delivered') AS reverted
FROM steps
GROUP BY order_id
