SELECT * FROM typed_product
