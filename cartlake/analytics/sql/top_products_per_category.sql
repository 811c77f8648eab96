WITH sales AS (
    SELECT order_date_key // 10000 AS year, (order_date_key // 100 % 100 + 2) // 3 AS quarter,
           product_category_name_english AS category, product_id, count(*) AS items_sold, sum(price) AS amount
    FROM final_fact JOIN warehouse_dim_product USING (product_id)
    WHERE order_status = 'delivered' AND order_date_key IS NOT NULL
    GROUP BY ALL
)
SELECT year, quarter, category, (row_number() OVER (shelf ORDER BY amount DESC, product_id))::INT AS place,
       product_id, items_sold, amount::DOUBLE AS revenue,
       amount::DOUBLE / nullif(sum(amount) OVER shelf, 0)::DOUBLE AS revenue_share
FROM sales
WINDOW shelf AS (PARTITION BY year, quarter, category)
QUALIFY place <= 3
