-- Offending row counts per warehouse table and check.
WITH internet AS (SELECT * FROM fact_internet_sales), reseller AS (SELECT * FROM fact_reseller_sales)
SELECT 'fact_internet_sales' AS table_name, 'duplicate_rows' AS check_name,
       (SELECT count(*) FROM internet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM internet)) AS bad_rows
UNION ALL SELECT 'fact_internet_sales', 'null_order_quantity', count(*) FILTER (WHERE order_quantity IS NULL) FROM internet
UNION ALL SELECT 'fact_internet_sales', 'null_sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM internet
UNION ALL SELECT 'fact_internet_sales', 'orphan_product', count(*) FROM internet f
    WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = f.product_key)
UNION ALL SELECT 'fact_internet_sales', 'orphan_buyer', count(*) FROM internet f
    WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key)
UNION ALL SELECT 'fact_internet_sales', 'orphan_territory', count(*) FROM internet f
    WHERE f.sales_territory_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_sales_territory t WHERE t.sales_territory_key = f.sales_territory_key)
UNION ALL SELECT 'fact_reseller_sales', 'duplicate_rows',
       (SELECT count(*) FROM reseller) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reseller))
UNION ALL SELECT 'fact_reseller_sales', 'null_order_quantity', count(*) FILTER (WHERE order_quantity IS NULL) FROM reseller
UNION ALL SELECT 'fact_reseller_sales', 'null_sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM reseller
UNION ALL SELECT 'fact_reseller_sales', 'orphan_product', count(*) FROM reseller f
    WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = f.product_key)
UNION ALL SELECT 'fact_reseller_sales', 'orphan_buyer', count(*) FROM reseller f
    WHERE f.reseller_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_reseller r WHERE r.reseller_key = f.reseller_key)
UNION ALL SELECT 'fact_reseller_sales', 'orphan_territory', count(*) FROM reseller f
    WHERE f.sales_territory_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_sales_territory t WHERE t.sales_territory_key = f.sales_territory_key)
UNION ALL SELECT 'dim_product', 'null_subcategory', count(*) FILTER (WHERE product_subcategory_key IS NULL) FROM dim_product
UNION ALL SELECT 'dim_product', 'orphan_subcategory', count(*) FROM dim_product p
    WHERE p.product_subcategory_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM dim_product_subcategory s WHERE s.product_subcategory_key = p.product_subcategory_key)
UNION ALL SELECT 'dim_product_subcategory', 'null_category', count(*) FILTER (WHERE product_category_key IS NULL)
    FROM dim_product_subcategory
UNION ALL SELECT 'dim_product_subcategory', 'orphan_category', count(*) FROM dim_product_subcategory s
    WHERE s.product_category_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM dim_product_category c WHERE c.product_category_key = s.product_category_key)
UNION ALL SELECT 'dim_customer', 'null_alternate_key', count(*) FILTER (WHERE customer_alternate_key IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'shared_alternate_key', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM dim_customer WHERE customer_alternate_key IS NOT NULL
    GROUP BY customer_alternate_key HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer', 'null_geography', count(*) FILTER (WHERE geography_key IS NULL) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'orphan_geography', count(*) FROM dim_customer c
    WHERE c.geography_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_geography g WHERE g.geography_key = c.geography_key)
UNION ALL SELECT 'dim_reseller', 'null_alternate_key', count(*) FILTER (WHERE reseller_alternate_key IS NULL) FROM dim_reseller
UNION ALL SELECT 'dim_reseller', 'shared_alternate_key', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM dim_reseller WHERE reseller_alternate_key IS NOT NULL
    GROUP BY reseller_alternate_key HAVING count(*) > 1)
UNION ALL SELECT 'dim_reseller', 'null_geography', count(*) FILTER (WHERE geography_key IS NULL) FROM dim_reseller
UNION ALL SELECT 'dim_reseller', 'orphan_geography', count(*) FROM dim_reseller r
    WHERE r.geography_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_geography g WHERE g.geography_key = r.geography_key)
UNION ALL SELECT 'dim_geography', 'null_postal_code', count(*) FILTER (WHERE postal_code IS NULL) FROM dim_geography
UNION ALL SELECT 'dim_geography', 'orphan_territory', count(*) FROM dim_geography g
    WHERE g.sales_territory_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_sales_territory t WHERE t.sales_territory_key = g.sales_territory_key)
