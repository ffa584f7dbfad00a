-- Warehouse fact rows of both channels from the current order lines and their headers.
WITH newest AS (
    SELECT sales_order_detail_id, max(modified_date) AS modified_date
    FROM order_detail GROUP BY sales_order_detail_id
), current_lines AS (
    SELECT DISTINCT d.* FROM order_detail d JOIN newest USING (sales_order_detail_id, modified_date)
)
SELECT CASE WHEN h.online_order_flag THEN 'internet' ELSE 'reseller' END AS channel,
       'SO' || l.sales_order_id AS sales_order_number,
       CAST(row_number() OVER (PARTITION BY l.sales_order_id ORDER BY l.sales_order_detail_id) AS INTEGER)
           AS sales_order_line_number,
       l.product_id AS product_key,
       h.customer_id AS buyer_key,
       h.sales_person_id AS employee_key,
       l.special_offer_id AS promotion_key,
       h.territory_id AS sales_territory_key,
       CAST(strftime(make_timestamp(epoch_us(h.order_date)), '%Y%m%d') AS INTEGER) AS order_date_key,
       l.order_qty AS order_quantity,
       l.unit_price,
       CAST(l.unit_price_discount AS DOUBLE) AS unit_price_discount_pct,
       l.line_total AS sales_amount,
       l.carrier_tracking_number,
       h.order_date,
       h.due_date,
       h.ship_date
FROM current_lines l
JOIN order_header h ON l.sales_order_id = h.sales_order_id
