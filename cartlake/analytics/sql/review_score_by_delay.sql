WITH scored AS (
    SELECT order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
           (SELECT avg(review_score) FROM current_order_review review
            WHERE review.order_id = header.order_id AND review_score BETWEEN 1 AND 5) AS score
    FROM current_order header
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND delay IS NOT NULL
)
SELECT ceil(delay / 7)::INT AS weeks_late, count(*) AS order_count, count(score) AS reviewed_orders,
       avg(score) AS avg_score, avg((score <= 2)::INT) AS unhappy_share
FROM scored
GROUP BY weeks_late
