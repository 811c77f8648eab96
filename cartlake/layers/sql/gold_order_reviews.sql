SELECT * REPLACE (review_score::DOUBLE AS review_score) FROM reviews_per_order
