SELECT ingestion_date, product_id, product_category_name,
       coalesce((SELECT min(t.product_category_name_english) FROM raw_category_translation t
                 WHERE t.ingestion_date = p.ingestion_date
                   AND t.product_category_name = p.product_category_name),
                'unknown') AS product_category_name_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM typed_product p
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, product_id
    ORDER BY product_category_name, product_weight_g,
             product_length_cm, product_height_cm, product_width_cm) = 1
