-- Best-selling product (versions together) per ZIP and the category carrying most of its units there.
WITH per_category AS (
    SELECT zip, product_alternate_key, category, sum(qty) AS units
    FROM combined_lines WHERE zip IS NOT NULL
    GROUP BY ALL
), per_product AS (
    SELECT zip, product_alternate_key, sum(units) AS units,
           arg_min(category, [CASE WHEN units IS NULL THEN 1 ELSE 0 END, -coalesce(units, 0)]::BIGINT[]) AS category
    FROM (SELECT * FROM per_category ORDER BY category) GROUP BY ALL
)
SELECT zip AS ZipCode, product_alternate_key, CAST(units AS BIGINT) AS units, category
FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY units DESC NULLS LAST,
                                   product_alternate_key ASC NULLS LAST) AS rn
      FROM per_product)
WHERE rn = 1
