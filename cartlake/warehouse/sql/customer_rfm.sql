SELECT customer_unique_id, last_order_date, (DATE '2025-04-01' - last_order_date)::INT AS recency_days,
       frequency, monetary::DOUBLE AS monetary, scores[1] AS r_score, scores[2] AS f_score,
       scores[3] AS m_score, array_to_string(scores, '') AS rfm_segment
FROM rfm_after_each_load
WHERE as_of = (SELECT max(ingestion_date) FROM batch_dates)
