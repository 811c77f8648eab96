WITH bought AS (
    SELECT order_id, order_purchase_timestamp AS moment, min(ingestion_date) AS reported
    FROM typed_order WHERE order_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT date_trunc('hour', moment) AS window_start, count(*) AS purchases,
           count(*) FILTER (EXISTS (FROM (SELECT DISTINCT ingestion_date AS day FROM raw_order)
                                    WHERE day > moment::DATE AND day < reported)) AS late_purchases
    FROM bought
    GROUP BY 1
)
SELECT window_start, purchases,
       (sum(purchases) OVER (ORDER BY window_start RANGE INTERVAL 23 HOURS PRECEDING))::BIGINT
           AS purchases_24h,
       late_purchases
FROM hours
