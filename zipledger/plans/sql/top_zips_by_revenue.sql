-- The ten ZIPs with the highest combined revenue, over a view named `report`.
SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC, ZipCode) AS INTEGER) AS rank, ZipCode, TotalRevenue
FROM report
WHERE TotalRevenue IS NOT NULL
ORDER BY TotalRevenue DESC, ZipCode
LIMIT 10
