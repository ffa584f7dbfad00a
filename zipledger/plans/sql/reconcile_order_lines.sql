-- Warehouse fact lines matched to current order-entry lines by order number and position.
WITH dw AS (
    SELECT DISTINCT sales_order_number, sales_order_line_number AS line_number,
           order_quantity AS dw_quantity, sales_amount AS dw_amount, product_key AS dw_product
    FROM (SELECT sales_order_number, sales_order_line_number, order_quantity, sales_amount, product_key
          FROM fact_internet_sales
          UNION ALL
          SELECT sales_order_number, sales_order_line_number, order_quantity, sales_amount, product_key
          FROM fact_reseller_sales)
), current_lines AS (
    SELECT DISTINCT d.* FROM order_detail d
    JOIN (SELECT sales_order_detail_id, max(modified_date) AS newest
          FROM order_detail GROUP BY sales_order_detail_id) m
      ON d.sales_order_detail_id = m.sales_order_detail_id AND d.modified_date = m.newest
), oltp AS (
    SELECT 'SO' || CAST(sales_order_id AS VARCHAR) AS sales_order_number,
           CAST(row_number() OVER (PARTITION BY sales_order_id ORDER BY sales_order_detail_id) AS INTEGER) AS line_number,
           order_qty AS oltp_quantity, line_total AS oltp_amount, product_id AS oltp_product
    FROM current_lines
)
SELECT coalesce(dw.sales_order_number, oltp.sales_order_number) AS sales_order_number,
       coalesce(dw.line_number, oltp.line_number) AS line_number,
       dw_quantity, dw_amount, dw_product, oltp_quantity, oltp_amount, oltp_product,
       CASE WHEN oltp.sales_order_number IS NULL THEN 'dw_only'
            WHEN dw.sales_order_number IS NULL THEN 'oltp_only'
            WHEN dw_quantity IS NOT DISTINCT FROM oltp_quantity AND dw_amount IS NOT DISTINCT FROM oltp_amount
                 AND dw_product IS NOT DISTINCT FROM oltp_product THEN 'equal'
            ELSE 'differ' END AS status
FROM dw FULL JOIN oltp
  ON dw.sales_order_number = oltp.sales_order_number AND dw.line_number = oltp.line_number
