-- Quarantined fact rows with the first reason each fails: later copies of an
-- identical row, null quantity or amount, unknown product, no category path,
-- unknown buyer, unknown territory.
WITH internet AS (
    SELECT 'internet' AS channel, f.*, f.customer_key AS buyer_key,
           row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number, product_key, customer_key,
                              promotion_key, currency_key, sales_territory_key, order_date_key, order_quantity,
                              unit_price, unit_price_discount_pct, sales_amount, tax_amt, freight, order_date,
                              due_date, ship_date) AS copy,
           EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key) AS buyer_found
    FROM fact_internet_sales f
), reseller AS (
    SELECT 'reseller' AS channel, f.*, f.reseller_key AS buyer_key,
           row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number, product_key, reseller_key,
                              employee_key, promotion_key, currency_key, sales_territory_key, order_date_key,
                              order_quantity, unit_price, unit_price_discount_pct, sales_amount, tax_amt, freight,
                              carrier_tracking_number, order_date, due_date, ship_date) AS copy,
           EXISTS (SELECT 1 FROM dim_reseller r WHERE r.reseller_key = f.reseller_key) AS buyer_found
    FROM fact_reseller_sales f
), rows AS (
    SELECT channel, sales_order_number, sales_order_line_number, product_key, buyer_key, order_quantity,
           sales_amount, sales_territory_key, copy, buyer_found FROM internet
    UNION ALL
    SELECT channel, sales_order_number, sales_order_line_number, product_key, buyer_key, order_quantity,
           sales_amount, sales_territory_key, copy, buyer_found FROM reseller
), checked AS (
    SELECT r.*,
           CASE WHEN r.copy > 1 THEN 'duplicate'
                WHEN r.order_quantity IS NULL THEN 'null_quantity'
                WHEN r.sales_amount IS NULL THEN 'null_amount'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = r.product_key) THEN 'orphan_product'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product p
                                 JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
                                 JOIN dim_product_category c ON s.product_category_key = c.product_category_key
                                 WHERE p.product_key = r.product_key) THEN 'no_category'
                WHEN NOT r.buyer_found THEN 'orphan_buyer'
                WHEN NOT EXISTS (SELECT 1 FROM dim_sales_territory t
                                 WHERE t.sales_territory_key = r.sales_territory_key) THEN 'orphan_territory'
           END AS reason
    FROM rows r
)
SELECT channel, sales_order_number, sales_order_line_number, product_key, buyer_key, reason
FROM checked
WHERE reason IS NOT NULL
