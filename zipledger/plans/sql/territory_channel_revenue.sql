-- Revenue, units and lines per territory and channel, all countries.
SELECT t.sales_territory_key, f.channel, t.sales_territory_region,
       count(*) AS lines, CAST(sum(f.order_quantity) AS BIGINT) AS units,
       CAST(sum(f.sales_amount) AS DECIMAL(29, 4)) AS revenue
FROM (SELECT 'internet' AS channel, sales_territory_key, order_quantity, sales_amount FROM fact_internet_sales
      UNION ALL
      SELECT 'reseller', sales_territory_key, order_quantity, sales_amount FROM fact_reseller_sales) f
JOIN dim_sales_territory t ON f.sales_territory_key = t.sales_territory_key
GROUP BY ALL
