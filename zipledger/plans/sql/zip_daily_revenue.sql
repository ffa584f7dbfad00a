-- Revenue, units and lines per ZIP and UTC order day over the combined US lines.
SELECT zip AS ZipCode,
       CAST(make_timestamp(epoch_us(order_date)) AS DATE) AS order_day,
       CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units,
       count(*) AS lines
FROM combined_lines
WHERE zip IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
