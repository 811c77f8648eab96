SELECT f.order_id, f.order_item_id, last_loaded AS source_date,
       f.order_date_key AS old_order_date_key, w.order_date_key AS new_order_date_key,
       f.approved_date_key AS old_approved_date_key, w.approved_date_key AS new_approved_date_key,
       f.delivered_date_key AS old_delivered_date_key, w.delivered_date_key AS new_delivered_date_key
FROM final_fact f
JOIN winning_fact_rows w
  ON w.order_id = f.order_id AND w.order_item_id = f.order_item_id AND w.ingestion_date = last_loaded
WHERE f.order_date_key IS DISTINCT FROM w.order_date_key
   OR f.approved_date_key IS DISTINCT FROM w.approved_date_key
   OR f.delivered_date_key IS DISTINCT FROM w.delivered_date_key
