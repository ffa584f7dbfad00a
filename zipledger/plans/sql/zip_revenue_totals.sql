-- Lines, revenue lines, total and half-up average line revenue per ZIP.
SELECT zip AS ZipCode,
       count(*) AS Lines,
       count(revenue) AS RevenueLines,
       CAST(sum(revenue) AS DECIMAL(29, 4)) AS TotalRevenue,
       CAST(CAST((2 * CAST(sum(revenue) * 10000 AS HUGEINT) + count(revenue))
                 // nullif(2 * count(revenue), 0) AS DECIMAL(23, 0)) * 0.0001 AS DECIMAL(23, 4))
           AS AverageAmountofTransactions
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY zip
