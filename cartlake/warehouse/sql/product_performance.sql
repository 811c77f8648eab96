SELECT product_category_name_english AS category, count(*) AS total_items_sold,
       sum(price)::DOUBLE AS total_revenue,
       round(avg(review_score)::DECIMAL(30, 10), 2)::DOUBLE AS avg_review_score,
       ((sum(price) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_price
FROM final_fact JOIN warehouse_dim_product USING (product_id)
GROUP BY ALL
