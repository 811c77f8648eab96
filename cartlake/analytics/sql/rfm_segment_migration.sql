WITH newest AS (
    SELECT max(ingestion_date) AS day
    FROM (FROM raw_order UNION ALL BY NAME FROM raw_order_item UNION ALL BY NAME FROM raw_customer
          UNION ALL BY NAME FROM raw_seller UNION ALL BY NAME FROM raw_product)
), earlier AS (
    FROM rfm_after_each_load
    WHERE as_of = (SELECT max(ingestion_date) FROM batch_dates WHERE ingestion_date < (FROM newest))
), final AS (
    FROM rfm_after_each_load WHERE as_of = (FROM newest)
)
SELECT coalesce(array_to_string(a.scores, ''), 'none') AS from_segment,
       coalesce(array_to_string(z.scores, ''), 'none') AS to_segment, count(*) AS people,
       sum(coalesce(z.monetary, 0) - coalesce(a.monetary, 0))::DOUBLE AS monetary_change
FROM earlier a FULL JOIN final z ON a.customer_unique_id IS NOT DISTINCT FROM z.customer_unique_id
GROUP BY ALL
