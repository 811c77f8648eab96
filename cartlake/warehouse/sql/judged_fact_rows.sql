-- Each gold fact row with what its own date's load knows about its ids and zips.
SELECT f.*, order_item_id IS NULL AS null_item_id,
       NOT EXISTS (FROM raw_customer d WHERE d.customer_id = f.customer_id
                   AND d.ingestion_date <= f.ingestion_date) AS unknown_customer,
       NOT EXISTS (FROM raw_product d WHERE d.product_id = f.product_id
                   AND d.ingestion_date <= f.ingestion_date) AS unknown_product,
       NOT EXISTS (FROM raw_seller d WHERE d.seller_id = f.seller_id
                   AND d.ingestion_date <= f.ingestion_date) AS unknown_seller,
       (SELECT min(zip_code_prefix) FROM gold_dim_location d
        WHERE zip_code_prefix = customer_zip_code_prefix
          AND d.ingestion_date <= f.ingestion_date) AS customer_zip,
       (SELECT min(zip_code_prefix) FROM gold_dim_location d
        WHERE zip_code_prefix = seller_zip_code_prefix
          AND d.ingestion_date <= f.ingestion_date) AS seller_zip
FROM fact_per_batch f
