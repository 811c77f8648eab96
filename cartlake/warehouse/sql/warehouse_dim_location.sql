SELECT * EXCLUDE (ingestion_date), min(ingestion_date) OVER (PARTITION BY zip_code_prefix) AS first_loaded,
       ingestion_date AS last_loaded
FROM gold_dim_location
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY zip_code_prefix)
