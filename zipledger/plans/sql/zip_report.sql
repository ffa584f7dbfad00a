-- The ZIP report over a view named `lines` (qty, revenue, buyer, category and the
-- grouping columns {keys}): three summaries, each with one row per group, side by side.
-- The average is rounded half-up with integer arithmetic (amounts are >= 0).
WITH money AS (
    SELECT {keys}, sum(revenue) AS total, count(revenue) AS paid_lines
    FROM lines GROUP BY ALL
), people AS (
    SELECT {keys}, count(buyer) AS buyers
    FROM (SELECT DISTINCT {keys}, buyer FROM lines) GROUP BY ALL
), favourites AS (
    -- Most units first, then the smaller name; groups without units or names come last.
    SELECT {keys}, first(category ORDER BY units DESC NULLS LAST, category NULLS LAST) AS favourite
    FROM (SELECT {keys}, category, sum(qty) AS units FROM lines GROUP BY ALL) GROUP BY ALL
)
SELECT {outputs},
       buyers AS DistinctBuyers,
       CAST(CAST((2 * CAST(total * 10000 AS HUGEINT) + paid_lines) // nullif(2 * paid_lines, 0)
                 AS DECIMAL(23, 0)) * 0.0001 AS DECIMAL(23, 4)) AS AverageAmountofTransactions,
       CAST(total AS DECIMAL(29, 4)) AS TotalRevenue,
       favourite AS MostPopularProductCategory
FROM money JOIN people USING ({keys}) JOIN favourites USING ({keys})
ORDER BY {keys}
