-- Orders shipped over seven days after their date, or unshipped though newer orders are past their deadline.
SELECT sales_order_id, customer_id, order_date, deadline
FROM (SELECT *, order_date + INTERVAL 168 HOUR AS deadline, max(order_date) OVER () AS now FROM order_header)
WHERE status IS DISTINCT FROM 6 AND (ship_date > deadline OR (ship_date IS NULL AND deadline < now))
