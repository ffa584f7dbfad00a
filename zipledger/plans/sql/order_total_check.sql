-- Orders whose subtotal disagrees with the sum of their current lines.
WITH current_lines AS (
    SELECT DISTINCT d.* FROM order_detail d
    JOIN (SELECT sales_order_detail_id, max(modified_date) AS newest
          FROM order_detail GROUP BY sales_order_detail_id) m
      ON d.sales_order_detail_id = m.sales_order_detail_id AND d.modified_date = m.newest
), totals AS (
    SELECT sales_order_id, sum(line_total) AS lines_total FROM current_lines GROUP BY sales_order_id
)
SELECT h.sales_order_id, h.sub_total,
       CAST(t.lines_total AS DECIMAL(29, 4)) AS lines_total,
       CAST(h.sub_total - t.lines_total AS DECIMAL(30, 4)) AS difference
FROM order_header h LEFT JOIN totals t ON h.sales_order_id = t.sales_order_id
WHERE t.lines_total IS NULL OR t.lines_total <> h.sub_total
