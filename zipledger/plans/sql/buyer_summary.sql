-- Per business key: lines, units, revenue, distinct ZIPs and channels used.
SELECT buyer,
       count(*) AS lines,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
       count(DISTINCT zip) AS zip_codes,
       CASE WHEN count(DISTINCT channel) = 2 THEN 'both' ELSE min(channel) END AS channels
FROM combined_lines
WHERE buyer IS NOT NULL
GROUP BY buyer
