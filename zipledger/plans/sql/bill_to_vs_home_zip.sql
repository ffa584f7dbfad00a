-- Orders billed to a ZIP other than the buyer's home ZIP.
WITH homes AS (
    SELECT customer_key AS customer_id, geography_key FROM dim_customer WHERE customer_key IS NOT NULL
    UNION ALL
    SELECT reseller_key, geography_key FROM dim_reseller r
    WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = r.reseller_key)
)
SELECT h.sales_order_id, h.customer_id,
       substring(g.postal_code, 1, 5) AS home_zip, substring(a.postal_code, 1, 5) AS bill_zip
FROM order_header h
JOIN homes ON h.customer_id = homes.customer_id
JOIN dim_geography g ON homes.geography_key = g.geography_key
JOIN postal_address a ON h.bill_to_address_id = a.address_id
WHERE substring(g.postal_code, 1, 5) <> substring(a.postal_code, 1, 5)
