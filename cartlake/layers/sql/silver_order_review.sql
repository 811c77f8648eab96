SELECT * FROM typed_order_review
