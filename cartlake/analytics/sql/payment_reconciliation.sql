WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due
    FROM current_order_item GROUP BY ALL
), payments AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS got FROM current_order_payment GROUP BY ALL
)
SELECT order_id, due::DOUBLE AS billed, got::DOUBLE AS paid, (got - due)::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN got IS NULL THEN 'no_payment'
            WHEN got - due > 0.01 THEN 'overpaid' WHEN due - got > 0.01 THEN 'underpaid'
            ELSE 'matched' END AS outcome
FROM bills FULL JOIN payments USING (order_id)
