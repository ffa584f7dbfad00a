-- Product versions with a complete subcategory and category path.
SELECT p.product_key, p.product_alternate_key, p.english_product_name,
       p.product_subcategory_key, s.english_product_subcategory_name,
       s.product_category_key, c.english_product_category_name
FROM dim_product p
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category c ON s.product_category_key = c.product_category_key
