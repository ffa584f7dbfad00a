-- Internet and reseller revenue, units and lines side by side per ZIP.
SELECT zip AS ZipCode,
       CAST(sum(revenue) FILTER (WHERE channel = 'internet') AS DECIMAL(29, 4)) AS internet_revenue,
       CAST(sum(revenue) FILTER (WHERE channel = 'reseller') AS DECIMAL(29, 4)) AS reseller_revenue,
       CAST(sum(qty) FILTER (WHERE channel = 'internet') AS BIGINT) AS internet_units,
       CAST(sum(qty) FILTER (WHERE channel = 'reseller') AS BIGINT) AS reseller_units,
       count(*) FILTER (WHERE channel = 'internet') AS internet_lines,
       count(*) FILTER (WHERE channel = 'reseller') AS reseller_lines
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY zip
