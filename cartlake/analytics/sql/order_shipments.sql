SELECT DISTINCT order_id, seller_id FROM current_order_item WHERE seller_id IS NOT NULL
