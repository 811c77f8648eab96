SELECT ingestion_date, customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix
FROM raw_customer
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, customer_id ORDER BY customer_unique_id, customer_zip_code_prefix) = 1
