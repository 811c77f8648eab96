SELECT * EXCLUDE (first_loaded) FROM warehouse_dim_customer
