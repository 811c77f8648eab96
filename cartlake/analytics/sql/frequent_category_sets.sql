WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM basket_members JOIN current_product USING (product_id)
    WHERE category IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) FROM members
), grown(order_id, categories) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM grown JOIN members USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, (FROM total) / 500)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS baskets, count(*) / (FROM total) AS support
FROM grown
WHERE len(categories) > 0
GROUP BY categories
