-- Distinct fact lines with the list price of their product's version in force on the order date.
WITH lines AS (
    SELECT DISTINCT 'internet' AS channel, sales_order_number, sales_order_line_number, product_key, order_date, unit_price
    FROM fact_internet_sales
    UNION ALL
    SELECT DISTINCT 'reseller', sales_order_number, sales_order_line_number, product_key, order_date, unit_price
    FROM fact_reseller_sales
)
SELECT l.channel, l.sales_order_number, l.sales_order_line_number, p.product_alternate_key,
       v.product_key AS version_key, v.list_price, l.unit_price,
       CAST(l.unit_price - v.list_price AS DECIMAL(20, 4)) AS price_difference
FROM lines l
JOIN dim_product p USING (product_key)
LEFT JOIN dim_product v
  ON v.product_alternate_key = p.product_alternate_key
 AND v.start_date <= l.order_date AND (v.end_date IS NULL OR v.end_date > l.order_date)
QUALIFY row_number() OVER (
    PARTITION BY l.channel, l.sales_order_number, l.sales_order_line_number
    ORDER BY v.end_date ASC NULLS LAST, v.product_key DESC) = 1
