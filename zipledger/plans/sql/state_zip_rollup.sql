-- Lines, units, revenue and distinct buyers per ZIP, per state and overall.
SELECT CASE grouping(state, zip) WHEN 0 THEN 'zip' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state AS StateProvinceCode,
       zip AS ZipCode,
       count(*) AS lines,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
       count(DISTINCT buyer) AS buyers
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY ROLLUP (state, zip)
