-- Separator-less order-line identifiers produced by two or more (order, line) pairs.
WITH pairs AS (
    SELECT sales_order_number, sales_order_line_number, count(*) AS fact_rows
    FROM (SELECT sales_order_number, sales_order_line_number FROM fact_internet_sales
          UNION ALL
          SELECT sales_order_number, sales_order_line_number FROM fact_reseller_sales)
    WHERE sales_order_number IS NOT NULL AND sales_order_line_number IS NOT NULL
    GROUP BY ALL
)
SELECT sales_order_number || CAST(sales_order_line_number AS VARCHAR) AS line_id,
       count(*) AS pairs,
       CAST(sum(fact_rows) AS BIGINT) AS fact_rows
FROM pairs
GROUP BY 1
HAVING count(*) >= 2
