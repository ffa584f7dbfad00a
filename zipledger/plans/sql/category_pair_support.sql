-- Category pairs bought in the same order, with support over all warehouse orders.
WITH lines AS (
    SELECT f.sales_order_number AS order_number, pc.english_product_category_name AS category
    FROM (SELECT sales_order_number, product_key FROM fact_internet_sales
          UNION ALL
          SELECT sales_order_number, product_key FROM fact_reseller_sales) f
    JOIN dim_product p ON f.product_key = p.product_key
    JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
    JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
    WHERE f.sales_order_number IS NOT NULL
), baskets AS (
    SELECT DISTINCT order_number, category FROM lines
), total AS (
    SELECT count(DISTINCT order_number) AS orders FROM baskets
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS pair_orders,
       count(*) / max(total.orders) AS support
FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.category < b.category, total
GROUP BY a.category, b.category
HAVING count(*) >= 0.01 * max(total.orders)
