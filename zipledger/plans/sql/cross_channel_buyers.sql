-- Business keys buying online and as a reseller in the same ZIP.
SELECT zip AS ZipCode, buyer,
       count(*) FILTER (WHERE channel = 'internet') AS internet_lines,
       count(*) FILTER (WHERE channel = 'reseller') AS reseller_lines
FROM combined_lines
WHERE zip IS NOT NULL AND buyer IS NOT NULL
GROUP BY zip, buyer
HAVING count(*) FILTER (WHERE channel = 'internet') > 0 AND count(*) FILTER (WHERE channel = 'reseller') > 0
