-- Products (all versions together) ranked by units over the combined US lines.
SELECT product_alternate_key,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(29, 4)) AS revenue,
       count(*) AS lines,
       CAST(rank() OVER (ORDER BY sum(qty) DESC NULLS LAST) AS BIGINT) AS rank
FROM combined_lines
GROUP BY product_alternate_key
