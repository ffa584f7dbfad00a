-- Two ZIP reports side by side (views `left_report` and `right_report`), with
-- right-minus-left deltas and a status per ZIP.
SELECT coalesce(l.ZipCode, r.ZipCode) AS ZipCode,
       l.DistinctBuyers AS left_buyers, r.DistinctBuyers AS right_buyers,
       l.TotalRevenue AS left_revenue, r.TotalRevenue AS right_revenue,
       l.AverageAmountofTransactions AS left_average, r.AverageAmountofTransactions AS right_average,
       l.MostPopularProductCategory AS left_category, r.MostPopularProductCategory AS right_category,
       CAST(r.TotalRevenue - l.TotalRevenue AS DECIMAL(30, 4)) AS revenue_delta,
       r.DistinctBuyers - l.DistinctBuyers AS buyers_delta,
       CASE WHEN r.ZipCode IS NULL THEN 'left_only'
            WHEN l.ZipCode IS NULL THEN 'right_only'
            WHEN l.DistinctBuyers IS NOT DISTINCT FROM r.DistinctBuyers
                 AND l.TotalRevenue IS NOT DISTINCT FROM r.TotalRevenue
                 AND l.AverageAmountofTransactions IS NOT DISTINCT FROM r.AverageAmountofTransactions
                 AND l.MostPopularProductCategory IS NOT DISTINCT FROM r.MostPopularProductCategory
            THEN 'match' ELSE 'mismatch' END AS status
FROM left_report l FULL JOIN right_report r ON l.ZipCode = r.ZipCode
