SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
                  payment_value::DOUBLE AS payment_value, review_score::DOUBLE AS review_score)
FROM fact_per_batch
