-- Distinct business keys per ZIP over the combined US lines, null ZIP included.
SELECT zip AS ZipCode, count(DISTINCT buyer) AS NumberofBuyers
FROM combined_lines
GROUP BY zip
