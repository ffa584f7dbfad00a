-- Order-entry lines of every country: each order_detail row as stored that
-- finds its product hierarchy, order header, the header's territory, bill-to
-- address and buyer account (online customer first, else reseller).
WITH accounts AS (
    SELECT customer_key AS customer_id, customer_alternate_key AS account_number
    FROM dim_customer WHERE customer_key IS NOT NULL
    UNION ALL
    SELECT reseller_key, reseller_alternate_key FROM dim_reseller r
    WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = r.reseller_key)
)
SELECT d.order_qty AS qty,
       d.line_total AS revenue,
       substring(a.postal_code, 1, 5) AS zip,
       acc.account_number AS buyer,
       pc.english_product_category_name AS category,
       h.online_order_flag AS online,
       t.country_region_code AS territory_code,
       a.country_region_code AS address_code
FROM {order_detail} d
JOIN dim_product p ON d.product_id = p.product_key
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
JOIN order_header h ON d.sales_order_id = h.sales_order_id
JOIN dim_sales_territory t ON h.territory_id = t.sales_territory_key
JOIN postal_address a ON h.bill_to_address_id = a.address_id
JOIN accounts acc ON h.customer_id = acc.customer_id
