SELECT seller_id, city AS seller_city, state AS seller_state, count(DISTINCT order_id) AS total_orders,
       sum(price)::DOUBLE AS total_revenue,
       round(avg(review_score)::DECIMAL(30, 10), 2)::DOUBLE AS avg_review_score,
       count(DISTINCT customer_id) AS unique_customers
FROM final_fact JOIN warehouse_dim_location ON zip_code_prefix = seller_zip
GROUP BY ALL
