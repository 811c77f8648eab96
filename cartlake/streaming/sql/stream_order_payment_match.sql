SELECT o.order_id, o.ingestion_date, count(DISTINCT payment_sequential) AS payment_count,
       min(p.ingestion_date) AS first_payment_date,
       CASE WHEN first_payment_date IS NULL THEN 'unmatched'
            WHEN first_payment_date = o.ingestion_date THEN 'same_batch' ELSE 'late' END AS outcome
FROM raw_order o
LEFT JOIN typed_order_payment p
       ON p.order_id = o.order_id AND p.ingestion_date - o.ingestion_date BETWEEN 0 AND 31
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id, o.ingestion_date
