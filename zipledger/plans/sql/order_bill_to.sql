-- Every order with its account, territory code and bill-to ZIP and country.
WITH accounts AS (
    SELECT customer_key AS customer_id, customer_alternate_key AS account_number
    FROM dim_customer WHERE customer_key IS NOT NULL
    UNION ALL
    SELECT reseller_key, reseller_alternate_key FROM dim_reseller r
    WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = r.reseller_key)
)
SELECT h.sales_order_id, h.online_order_flag, acc.account_number,
       t.country_region_code AS territory_code,
       substring(a.postal_code, 1, 5) AS bill_to_zip,
       a.country_region_code AS bill_to_country
FROM order_header h
LEFT JOIN accounts acc ON h.customer_id = acc.customer_id
LEFT JOIN dim_sales_territory t ON h.territory_id = t.sales_territory_key
LEFT JOIN postal_address a ON h.bill_to_address_id = a.address_id
