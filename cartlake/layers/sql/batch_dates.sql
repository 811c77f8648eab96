-- The ingestion dates of any entity.
SELECT ingestion_date FROM raw_order
UNION SELECT ingestion_date FROM raw_order_item
UNION SELECT ingestion_date FROM raw_order_payment
UNION SELECT ingestion_date FROM raw_order_review
UNION SELECT ingestion_date FROM raw_customer
UNION SELECT ingestion_date FROM raw_seller
UNION SELECT ingestion_date FROM raw_product
UNION SELECT ingestion_date FROM raw_geolocation
UNION SELECT ingestion_date FROM raw_category_translation
