-- Average revenue per distinct order in each ZIP, rounded half-up.
SELECT zip AS ZipCode,
       count(DISTINCT order_number) AS orders,
       CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
       CAST(CAST((2 * CAST(sum(revenue) * 10000 AS HUGEINT) + count(DISTINCT order_number))
                 // nullif(2 * count(DISTINCT order_number), 0) AS DECIMAL(23, 0)) * 0.0001
            AS DECIMAL(23, 4)) AS average_order_value
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY zip
