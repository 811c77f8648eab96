SELECT * REPLACE (payment_value::DOUBLE AS payment_value) FROM payments_per_order
