SELECT * FROM typed_seller
