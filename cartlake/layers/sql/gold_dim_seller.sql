SELECT ingestion_date, seller_id, min(seller_zip_code_prefix) AS zip_code_prefix
FROM raw_seller
WHERE seller_id IS NOT NULL
GROUP BY ALL
