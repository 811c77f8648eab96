SELECT DISTINCT order_id, product_id FROM current_order_item WHERE product_id IS NOT NULL
