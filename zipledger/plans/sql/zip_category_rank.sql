-- Position of each category within its ZIP by units, most first, ties by name.
SELECT zip AS ZipCode, category AS EnglishProductCategoryName, sum(qty) AS TotalOrders,
       CAST(row_number() OVER (PARTITION BY zip ORDER BY sum(qty) DESC NULLS LAST,
                                                         category ASC NULLS LAST) AS INTEGER) AS Row
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY zip, category
