-- US order-entry lines as wide rows, null ZIPs kept, every stored version kept.
WITH accounts AS (
    SELECT customer_key AS customer_id, customer_alternate_key AS account_number
    FROM dim_customer WHERE customer_key IS NOT NULL
    UNION ALL
    SELECT reseller_key, reseller_alternate_key FROM dim_reseller r
    WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = r.reseller_key)
)
SELECT d.order_qty AS OrderQuantity,
       d.line_total AS Revenue,
       d.product_id AS ProductID,
       p.product_subcategory_key AS ProductSubcategoryID,
       s.english_product_subcategory_name AS ProductSubcategoryName,
       s.product_category_key AS ProductCategoryID,
       pc.english_product_category_name AS ProductCategoryName,
       t.country_region_code AS SalesTerritoryCountry,
       substring(a.postal_code, 1, 5) AS ZipCode,
       acc.account_number AS AccountNumber,
       h.online_order_flag AS OnlineOrderFlag
FROM order_detail d
JOIN dim_product p ON d.product_id = p.product_key
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
JOIN order_header h ON d.sales_order_id = h.sales_order_id
JOIN dim_sales_territory t ON h.territory_id = t.sales_territory_key
JOIN postal_address a ON h.bill_to_address_id = a.address_id
JOIN accounts acc ON h.customer_id = acc.customer_id
WHERE t.country_region_code = 'US' AND a.country_region_code = 'US'
