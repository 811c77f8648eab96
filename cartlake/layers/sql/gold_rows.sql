-- Every gold row with its natural key and, for dimensions, its attributes as comparable text.
SELECT ingestion_date, 'dim_location' AS table_name, zip_code_prefix AS key,
       to_json((city, state, avg_lat, avg_lng))::VARCHAR AS content
FROM gold_dim_location
UNION ALL SELECT ingestion_date, 'dim_time', date_key::VARCHAR, '' FROM gold_dim_time
UNION ALL SELECT ingestion_date, 'dim_product', product_id,
                 to_json((product_category_name, product_category_name_english, product_weight_g,
                          product_length_cm, product_height_cm, product_width_cm))::VARCHAR
          FROM gold_dim_product
UNION ALL SELECT ingestion_date, 'dim_customer', customer_id,
                 to_json((customer_unique_id, zip_code_prefix))::VARCHAR
          FROM gold_dim_customer
UNION ALL SELECT ingestion_date, 'dim_seller', seller_id, to_json([zip_code_prefix])::VARCHAR
          FROM gold_dim_seller
UNION ALL SELECT ingestion_date, 'fact_order', to_json((order_id, order_item_id))::VARCHAR, NULL
          FROM fact_per_batch
