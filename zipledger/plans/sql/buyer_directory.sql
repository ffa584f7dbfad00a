-- Customers and resellers with their home place.
SELECT b.channel, b.buyer_key, b.alternate_key, substring(g.postal_code, 1, 5) AS zip_code,
       g.state_province_code, g.country_region_code, g.sales_territory_key
FROM (SELECT 'internet' AS channel, customer_key AS buyer_key, customer_alternate_key AS alternate_key,
             geography_key FROM dim_customer
      UNION ALL
      SELECT 'reseller', reseller_key, reseller_alternate_key, geography_key FROM dim_reseller) b
JOIN dim_geography g ON b.geography_key = g.geography_key
