-- Share of each ZIP's buyers with two or more distinct orders there.
WITH per_buyer AS (
    SELECT zip, buyer, count(DISTINCT order_number) AS orders
    FROM combined_lines WHERE zip IS NOT NULL GROUP BY zip, buyer
)
SELECT zip AS ZipCode,
       count(buyer) AS buyers,
       count(buyer) FILTER (WHERE orders >= 2) AS repeat_buyers,
       CASE WHEN count(buyer) > 0
            THEN CAST(count(buyer) FILTER (WHERE orders >= 2) AS DOUBLE) / count(buyer) END AS repeat_rate
FROM per_buyer
GROUP BY zip
