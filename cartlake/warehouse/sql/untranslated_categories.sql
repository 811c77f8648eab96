SELECT product_category_name, count(DISTINCT product_id) AS products, count(order_id) AS items_sold,
       coalesce(sum(price), 0)::DOUBLE AS revenue,
       (SELECT min(nullif(other.product_category_name_english, 'unknown')) FROM warehouse_dim_product other
        WHERE other.product_category_name = product.product_category_name) AS known_translation
FROM warehouse_dim_product product LEFT JOIN final_fact USING (product_id)
WHERE product_category_name IS NOT NULL AND product_category_name_english = 'unknown'
GROUP BY product_category_name
