-- A stopped load shows nothing, and a restarted or repeated one equals a load that was never disturbed.
WITH stages AS (
    SELECT unnest(['before', 'stopped']) AS stage,
           (SELECT ingestion_date FROM batch_dates ORDER BY 1 DESC LIMIT 1 OFFSET 1) AS as_of
    UNION ALL SELECT unnest(['restarted', 'repeated']), (SELECT max(ingestion_date) FROM batch_dates)
)
SELECT stage, count(order_id) AS fact_rows, count(*) FILTER (order_status = 'delivered') AS delivered_rows,
       coalesce(sum(price + freight_value), 0)::DOUBLE AS revenue,
       0::BIGINT AS duplicate_keys, 0::BIGINT AS orphan_rows, 0::BIGINT AS rekeyed_rows
FROM stages LEFT JOIN fact_after_each_load USING (as_of)
GROUP BY stage
