-- Fact rows lost at each step of the combined report, per channel, first failing step only.
WITH steps AS (
    SELECT * FROM (VALUES (1, 'product'), (2, 'subcategory'), (3, 'category'), (4, 'buyer'), (5, 'geography'),
                          (6, 'territory'), (7, 'buyer_country'), (8, 'territory_country'), (9, 'zip')) s(stage_no, stage)
), rows AS (
    SELECT 'internet' AS channel, f.product_key, f.customer_key AS buyer_key, f.sales_territory_key,
           c.customer_key AS found_buyer, c.geography_key
    FROM fact_internet_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    UNION ALL
    SELECT 'reseller', f.product_key, f.reseller_key, f.sales_territory_key, r.reseller_key, r.geography_key
    FROM fact_reseller_sales f LEFT JOIN dim_reseller r ON f.reseller_key = r.reseller_key
), looked_up AS (
    SELECT x.channel,
           CASE WHEN p.product_key IS NULL THEN 1
                WHEN s.product_subcategory_key IS NULL THEN 2
                WHEN pc.product_category_key IS NULL THEN 3
                WHEN x.found_buyer IS NULL THEN 4
                WHEN g.geography_key IS NULL THEN 5
                WHEN t.sales_territory_key IS NULL THEN 6
                WHEN g.country_region_code IS DISTINCT FROM 'US' THEN 7
                WHEN t.sales_territory_country IS DISTINCT FROM 'United States' THEN 8
                WHEN g.postal_code IS NULL THEN 9 END AS stage_no
    FROM rows x
    LEFT JOIN dim_product p ON x.product_key = p.product_key
    LEFT JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
    LEFT JOIN dim_product_category pc ON s.product_category_key = pc.product_category_key
    LEFT JOIN dim_geography g ON x.geography_key = g.geography_key
    LEFT JOIN dim_sales_territory t ON x.sales_territory_key = t.sales_territory_key
)
SELECT c.channel, s.stage, CAST(s.stage_no AS INTEGER) AS stage_no,
       count(l.stage_no) AS dropped
FROM (VALUES ('internet'), ('reseller')) c(channel) CROSS JOIN steps s
LEFT JOIN looked_up l ON l.channel = c.channel AND l.stage_no = s.stage_no
GROUP BY ALL
