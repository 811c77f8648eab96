-- Rounded half away from zero in whole numbers, since a quotient of decimals would be a double.
SELECT ingestion_date, order_id,
       (sign(sum(review_score))
        * ((abs(sum(review_score)) * 20 + count(review_score)) // (2 * count(review_score))))::BIGINT
       * 0.1 AS review_score
FROM typed_order_review
WHERE order_id IS NOT NULL
GROUP BY ingestion_date, order_id
