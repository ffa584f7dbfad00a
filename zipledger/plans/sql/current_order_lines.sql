-- Newest version of each order line; re-sent copies collapse to one row.
SELECT DISTINCT d.*
FROM order_detail d
JOIN (SELECT sales_order_detail_id, max(modified_date) AS newest
      FROM order_detail GROUP BY sales_order_detail_id) m
  ON d.sales_order_detail_id = m.sales_order_detail_id AND d.modified_date = m.newest
