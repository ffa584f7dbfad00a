-- Fact rows loaded more than once, with their number of copies.
SELECT 'internet' AS channel, sales_order_number, sales_order_line_number, count(*) AS copies
FROM fact_internet_sales GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'reseller', sales_order_number, sales_order_line_number, count(*)
FROM fact_reseller_sales GROUP BY ALL HAVING count(*) >= 2
