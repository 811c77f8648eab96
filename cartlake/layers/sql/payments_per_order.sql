WITH counted AS (
    SELECT *, count(payment_type) OVER (PARTITION BY ingestion_date, order_id, payment_type) AS uses
    FROM typed_order_payment
    WHERE order_id IS NOT NULL
)
SELECT ingestion_date, order_id,
       first(payment_type ORDER BY uses DESC, payment_type) AS payment_type,
       first(payment_installments ORDER BY payment_sequential, payment_installments) AS payment_installments,
       sum(payment_value) AS payment_value
FROM counted
GROUP BY ingestion_date, order_id
