SELECT * FROM typed_order
