SELECT state, city, avg_lat, avg_lng, count(DISTINCT order_id) AS total_orders,
       sum(price + freight_value)::DOUBLE AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM final_fact JOIN warehouse_dim_location ON zip_code_prefix = customer_zip
GROUP BY ALL
