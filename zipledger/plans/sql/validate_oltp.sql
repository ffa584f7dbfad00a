-- Offending row counts per order-entry table and check.
WITH current_lines AS (
    SELECT DISTINCT d.* FROM order_detail d
    JOIN (SELECT sales_order_detail_id, max(modified_date) AS newest
          FROM order_detail GROUP BY sales_order_detail_id) m
      ON d.sales_order_detail_id = m.sales_order_detail_id AND d.modified_date = m.newest
), totals AS (
    SELECT sales_order_id, sum(line_total) AS lines_total FROM current_lines GROUP BY sales_order_id
)
SELECT 'order_detail' AS table_name, 'duplicate_rows' AS check_name,
       (SELECT count(*) FROM order_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail)) AS bad_rows
UNION ALL SELECT 'order_detail', 'superseded_rows', count(*) FROM order_detail d
    WHERE d.modified_date < (SELECT max(modified_date) FROM order_detail x
                             WHERE x.sales_order_detail_id = d.sales_order_detail_id)
UNION ALL SELECT 'order_detail', 'orphan_order', count(*) FROM order_detail d
    WHERE d.sales_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.sales_order_id = d.sales_order_id)
UNION ALL SELECT 'order_detail', 'orphan_product', count(*) FROM order_detail d
    WHERE d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = d.product_id)
UNION ALL SELECT 'order_header', 'orphan_buyer', count(*) FROM order_header h
    WHERE h.customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = h.customer_id)
      AND NOT EXISTS (SELECT 1 FROM dim_reseller r WHERE r.reseller_key = h.customer_id)
UNION ALL SELECT 'order_header', 'null_territory', count(*) FILTER (WHERE territory_id IS NULL) FROM order_header
UNION ALL SELECT 'order_header', 'orphan_territory', count(*) FROM order_header h
    WHERE h.territory_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_sales_territory t WHERE t.sales_territory_key = h.territory_id)
UNION ALL SELECT 'order_header', 'orphan_bill_to', count(*) FROM order_header h
    WHERE h.bill_to_address_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM postal_address a WHERE a.address_id = h.bill_to_address_id)
UNION ALL SELECT 'order_header', 'orphan_ship_to', count(*) FROM order_header h
    WHERE h.ship_to_address_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM postal_address a WHERE a.address_id = h.ship_to_address_id)
UNION ALL SELECT 'order_header', 'subtotal_mismatch', count(*) FROM order_header h
    LEFT JOIN totals t ON h.sales_order_id = t.sales_order_id
    WHERE t.lines_total IS NULL OR t.lines_total IS DISTINCT FROM h.sub_total
UNION ALL SELECT 'postal_address', 'null_postal_code', count(*) FILTER (WHERE postal_code IS NULL) FROM postal_address
UNION ALL SELECT 'postal_address', 'null_country', count(*) FILTER (WHERE country_region_code IS NULL) FROM postal_address
