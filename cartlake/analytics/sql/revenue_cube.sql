WITH items AS (
    SELECT order_date_key // 10000 AS year, state, product_category_name_english AS category,
           order_id, seller_id, price + freight_value AS amount
    FROM final_fact
    JOIN warehouse_dim_product USING (product_id)
    LEFT JOIN warehouse_dim_location ON zip_code_prefix = customer_zip
    WHERE order_status = 'delivered'
)
SELECT grouping(year, state, category)::INT AS level, year, state, category, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT seller_id) AS seller_count,
       sum(amount)::DOUBLE AS revenue
FROM items
GROUP BY CUBE (year, state, category)
HAVING count(*) > 0
