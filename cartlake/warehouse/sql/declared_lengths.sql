SELECT unnest(['order_id', 'customer_id', 'customer_unique_id', 'seller_id', 'product_id', 'payment_type'])
           AS column_name, 50 AS longest
UNION ALL SELECT unnest(['zip_code_prefix', 'customer_zip_code_prefix', 'seller_zip_code_prefix']), 10
UNION ALL SELECT unnest(['city', 'product_category_name', 'product_category_name_english']), 100
UNION ALL SELECT 'state', 5
UNION ALL SELECT 'order_status', 30
