-- Distinct order lines changed more than 30 days after their order date.
SELECT d.sales_order_detail_id, d.sales_order_id, h.order_date, d.modified_date,
       CAST(floor((epoch_us(d.modified_date) - epoch_us(h.order_date)) / 86400000000) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM order_detail) d
JOIN order_header h ON d.sales_order_id = h.sales_order_id
WHERE epoch_us(d.modified_date) - epoch_us(h.order_date) > CAST(30 AS BIGINT) * 86400 * 1000000
