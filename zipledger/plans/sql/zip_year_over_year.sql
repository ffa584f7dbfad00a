-- Revenue, units and distinct buyers per ZIP and UTC order year, with the change from the ZIP's previous year.
WITH yearly AS (
    SELECT zip AS ZipCode, CAST(year(make_timestamp(epoch_us(order_date))) AS INTEGER) AS order_year,
           CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue, CAST(sum(qty) AS BIGINT) AS units,
           count(DISTINCT buyer) AS buyers
    FROM combined_lines
    WHERE zip IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT ZipCode, order_year, revenue, units, buyers,
       lag(order_year) OVER w AS previous_year,
       CAST(revenue - lag(revenue) OVER w AS DECIMAL(30, 4)) AS revenue_change,
       units - lag(units) OVER w AS units_change,
       buyers - lag(buyers) OVER w AS buyers_change
FROM yearly
WINDOW w AS (PARTITION BY ZipCode ORDER BY order_year)
