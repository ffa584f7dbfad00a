-- Units per ZIP and category over the combined US lines with a ZIP.
SELECT zip AS ZipCode, category AS EnglishProductCategoryName, sum(qty) AS TotalOrders
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY zip, category
