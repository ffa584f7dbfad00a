-- Units, revenue and lines per product version over the combined US lines (null ZIPs included).
SELECT l.product_key AS ProductKey, p.product_alternate_key, p.start_date, p.list_price,
       CAST(sum(l.qty) AS BIGINT) AS units, CAST(sum(l.revenue) AS DECIMAL(29, 4)) AS revenue,
       count(*) AS lines
FROM combined_lines l JOIN dim_product p ON l.product_key = p.product_key
GROUP BY ALL
