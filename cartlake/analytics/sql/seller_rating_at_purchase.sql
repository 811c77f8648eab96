WITH ratings AS (
    SELECT seller_id, review_score, review_answer_timestamp AS answered
    FROM current_order_review JOIN order_shipments USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT order_id, s.seller_id, order_purchase_timestamp AS purchased_at, count(review_score) AS prior_reviews,
       avg(review_score) AS prior_avg_score, -max((answered, -review_score))[2] AS last_score
FROM order_shipments s
JOIN current_order USING (order_id)
LEFT JOIN ratings r ON r.seller_id = s.seller_id AND answered < order_purchase_timestamp
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
