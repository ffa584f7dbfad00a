-- Row and declared column counts of the nine warehouse tables.
SELECT 'fact_internet_sales' AS table_name, count(*) AS rows, 17 AS columns FROM fact_internet_sales
UNION ALL SELECT 'fact_reseller_sales', count(*), 19 FROM fact_reseller_sales
UNION ALL SELECT 'dim_product', count(*), 12 FROM dim_product
UNION ALL SELECT 'dim_product_subcategory', count(*), 4 FROM dim_product_subcategory
UNION ALL SELECT 'dim_product_category', count(*), 5 FROM dim_product_category
UNION ALL SELECT 'dim_customer', count(*), 11 FROM dim_customer
UNION ALL SELECT 'dim_reseller', count(*), 9 FROM dim_reseller
UNION ALL SELECT 'dim_geography', count(*), 7 FROM dim_geography
UNION ALL SELECT 'dim_sales_territory', count(*), 6 FROM dim_sales_territory
