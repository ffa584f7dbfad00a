-- Internet sales lines of every country: each fact row that finds its product
-- hierarchy, customer, the customer's place and the sale territory.
SELECT f.order_quantity AS qty,
       f.sales_amount AS revenue,
       substring(g.postal_code, 1, 5) AS zip,
       c.customer_alternate_key AS buyer,
       pc.english_product_category_name AS category,
       'internet' AS channel,
       g.state_province_code AS state,
       g.postal_code AS postal_code,
       f.sales_order_number AS order_number,
       f.order_date AS order_date,
       f.product_key AS product_key,
       p.product_alternate_key AS product_alternate_key,
       g.country_region_code AS buyer_code,
       t.sales_territory_country AS territory_country,
       t.country_region_code AS territory_code
FROM fact_internet_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_geography g ON c.geography_key = g.geography_key
JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
