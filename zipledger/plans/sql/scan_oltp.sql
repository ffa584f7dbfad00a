-- Row and declared column counts of the tables the order-entry report reads.
SELECT 'order_detail' AS table_name, count(*) AS rows, 10 AS columns FROM order_detail
UNION ALL SELECT 'order_header', count(*), 20 FROM order_header
UNION ALL SELECT 'postal_address', count(*), 8 FROM postal_address
UNION ALL SELECT 'dim_product', count(*), 12 FROM dim_product
UNION ALL SELECT 'dim_product_subcategory', count(*), 4 FROM dim_product_subcategory
UNION ALL SELECT 'dim_product_category', count(*), 5 FROM dim_product_category
UNION ALL SELECT 'dim_sales_territory', count(*), 6 FROM dim_sales_territory
UNION ALL SELECT 'dim_customer', count(*), 11 FROM dim_customer
UNION ALL SELECT 'dim_reseller', count(*), 9 FROM dim_reseller
