WITH changes AS (
    SELECT seller_id, zip_code_prefix, ingestion_date AS valid_from
    FROM gold_dim_seller
    WINDOW dates AS (PARTITION BY seller_id ORDER BY ingestion_date)
    QUALIFY row_number() OVER dates = 1 OR lag(zip_code_prefix) OVER dates IS DISTINCT FROM zip_code_prefix
)
SELECT seller_id, (row_number() OVER periods)::INT AS version, zip_code_prefix, valid_from,
       lead(valid_from) OVER periods AS valid_to, lead(valid_from) OVER periods IS NULL AS is_current
FROM changes
WINDOW periods AS (PARTITION BY seller_id ORDER BY valid_from)
