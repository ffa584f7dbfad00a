-- Distinct fact lines whose amount is off quantity x price x (1 - discount) by more than 0.01.
SELECT channel, sales_order_number, sales_order_line_number,
       CAST(order_quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * (1 - unit_price_discount_pct) AS expected,
       sales_amount
FROM (SELECT DISTINCT 'internet' AS channel, * EXCLUDE (customer_key) FROM fact_internet_sales
      UNION ALL BY NAME
      SELECT DISTINCT 'reseller' AS channel, * EXCLUDE (reseller_key, employee_key, carrier_tracking_number)
      FROM fact_reseller_sales)
WHERE order_quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_price_discount_pct IS NOT NULL
  AND sales_amount IS NOT NULL
  AND abs(CAST(sales_amount AS DOUBLE)
          - CAST(order_quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * (1 - unit_price_discount_pct)) > 0.01
