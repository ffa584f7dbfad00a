-- US internet lines as wide rows, null ZIPs kept, copies kept.
SELECT f.order_quantity AS OrderQuantity,
       f.sales_order_number || rpad(CAST(f.sales_order_line_number AS VARCHAR), 30, ' ') AS Uorders,
       f.sales_amount AS Revenue,
       p.product_key AS ProductKey,
       p.english_product_name AS EnglishProductName,
       p.product_subcategory_key AS ProductSubcategoryKey,
       s.english_product_subcategory_name AS EnglishProductSubcategoryName,
       pc.english_product_category_name AS EnglishProductCategoryName,
       substring(g.postal_code, 1, 5) AS ZipCode,
       g.state_province_code AS StateProvinceCode,
       c.customer_key AS CustomerKey,
       c.customer_alternate_key AS CustomerAlternateKey,
       t.sales_territory_country AS SalesTerritoryCountry
FROM fact_internet_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_geography g ON c.geography_key = g.geography_key
JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
WHERE g.country_region_code = 'US' AND t.sales_territory_country = 'United States'
