SELECT DISTINCT * FROM typed_category_translation
