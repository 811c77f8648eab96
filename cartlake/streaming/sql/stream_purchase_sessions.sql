WITH events AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS moment
    FROM typed_order JOIN current_customer USING (customer_id)
    WHERE person IS NOT NULL AND order_id IS NOT NULL AND moment IS NOT NULL
), paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY person ORDER BY moment) AS pause FROM events
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY person ORDER BY moment) AS number
    FROM paused
)
SELECT person AS customer_unique_id, min(moment) AS session_start, max(moment) AS session_end,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY person, number
