SELECT * EXCLUDE (ingestion_date), min(ingestion_date) OVER (PARTITION BY customer_id) AS first_loaded,
       ingestion_date AS last_loaded
FROM gold_dim_customer
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY customer_id)
