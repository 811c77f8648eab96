WITH days AS (
    SELECT ingestion_date, order_purchase_timestamp::DATE AS d FROM typed_order
    UNION SELECT ingestion_date, order_approved_at::DATE FROM typed_order
    UNION SELECT ingestion_date, order_delivered_customer_date::DATE FROM typed_order
)
SELECT ingestion_date, strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
       week(d)::INT AS week_of_year, day(d)::INT AS day_of_month, (dayofweek(d) + 1)::INT AS day_of_week,
       dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM days
WHERE d IS NOT NULL
