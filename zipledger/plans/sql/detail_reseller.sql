-- US reseller lines as wide rows, null ZIPs kept, copies kept.
SELECT f.order_quantity AS OrderQuantity,
       f.sales_amount AS Revenue,
       p.product_key AS ProductKey,
       p.english_product_name AS EnglishProductName,
       p.product_subcategory_key AS ProductSubcategoryKey,
       s.english_product_subcategory_name AS EnglishProductSubcategoryName,
       pc.english_product_category_name AS EnglishProductCategoryName,
       substring(g.postal_code, 1, 5) AS ZipCode,
       g.state_province_code AS StateProvinceCode,
       r.reseller_key AS ResellerKey,
       r.reseller_alternate_key AS ResellerAlternateKey,
       t.sales_territory_country AS SalesTerritoryCountry
FROM fact_reseller_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
JOIN dim_reseller r ON f.reseller_key = r.reseller_key
JOIN dim_geography g ON r.geography_key = g.geography_key
JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
WHERE g.country_region_code = 'US' AND t.sales_territory_country = 'United States'
