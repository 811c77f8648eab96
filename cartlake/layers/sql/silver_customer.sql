SELECT * FROM typed_customer
