-- First and last order dates and order counts by channel per account.
WITH accounts AS (
    SELECT customer_key AS customer_id, customer_alternate_key AS account FROM dim_customer
    WHERE customer_key IS NOT NULL
    UNION ALL
    SELECT reseller_key, reseller_alternate_key FROM dim_reseller r
    WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = r.reseller_key)
)
SELECT a.account, min(h.order_date) AS first_order_date, max(h.order_date) AS last_order_date,
       count(DISTINCT h.sales_order_id) AS orders,
       count(DISTINCT h.sales_order_id) FILTER (WHERE h.online_order_flag) AS online_orders,
       count(DISTINCT h.sales_order_id) FILTER (WHERE NOT h.online_order_flag) AS reseller_orders
FROM order_header h JOIN accounts a ON h.customer_id = a.customer_id
WHERE a.account IS NOT NULL
GROUP BY a.account
