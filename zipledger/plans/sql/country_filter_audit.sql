-- Lines passing every join but exactly one of the two country tests, per channel.
WITH joined AS (
    SELECT 'internet' AS channel, g.country_region_code AS buyer_code, t.sales_territory_country AS country,
           f.sales_amount
    FROM fact_internet_sales f
    JOIN dim_product p ON f.product_key = p.product_key
    JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
    JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
    JOIN dim_customer c ON f.customer_key = c.customer_key
    JOIN dim_geography g ON c.geography_key = g.geography_key
    JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
    UNION ALL
    SELECT 'reseller', g.country_region_code, t.sales_territory_country, f.sales_amount
    FROM fact_reseller_sales f
    JOIN dim_product p ON f.product_key = p.product_key
    JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
    JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
    JOIN dim_reseller r ON f.reseller_key = r.reseller_key
    JOIN dim_geography g ON r.geography_key = g.geography_key
    JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
), tested AS (
    SELECT channel, sales_amount,
           coalesce(buyer_code = 'US', false) AS buyer_ok,
           coalesce(country = 'United States', false) AS territory_ok
    FROM joined
)
SELECT channel, CASE WHEN territory_ok THEN 'buyer_country' ELSE 'territory_country' END AS failed_test,
       count(*) AS lines, CAST(sum(sales_amount) AS DECIMAL(29, 4)) AS revenue
FROM tested
WHERE buyer_ok <> territory_ok
GROUP BY ALL
