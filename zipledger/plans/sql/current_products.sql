-- Current version per product business key: open version, else latest start, then larger key.
SELECT product_key, product_alternate_key, product_subcategory_key, english_product_name,
       list_price, start_date, status
FROM (SELECT *, row_number() OVER (PARTITION BY product_alternate_key
                                   ORDER BY (end_date IS NULL) DESC, start_date DESC, product_key DESC) AS rn
      FROM dim_product WHERE product_alternate_key IS NOT NULL)
WHERE rn = 1
