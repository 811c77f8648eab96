WITH RECURSIVE scores AS (
    SELECT order_id, avg(review_score) AS score FROM current_order_review
    WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
), observed AS (
    SELECT DISTINCT order_id, seller_id, product_id, score
    FROM current_order_item JOIN scores USING (order_id)
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
), fitted(step, seller_id, product_id, score, mean, effect) AS (
    -- Odd steps hold the product's effect and even steps the seller's.
    SELECT 0, seller_id, product_id, score, avg(score) OVER (), 0::DOUBLE FROM observed
    UNION ALL
    SELECT step + 1, seller_id, product_id, score, mean,
           sum(score - mean - effect) OVER party / (count(*) OVER party + 5)
    FROM fitted
    WHERE step < 20
    WINDOW party AS (PARTITION BY if(step % 2 = 0, product_id, seller_id))
)
SELECT seller_id, count(*) AS observations, avg(score) AS raw_score, max(mean + effect) AS adjusted_score
FROM fitted
WHERE step = 20
GROUP BY seller_id
