-- ZIPs where several categories share the most units, with the tie-break winner.
WITH units AS (
    SELECT zip, category, sum(qty) AS total FROM combined_lines WHERE zip IS NOT NULL GROUP BY ALL
), tops AS (
    SELECT zip, max(total) AS top_units FROM units GROUP BY zip
)
SELECT u.zip AS ZipCode, CAST(t.top_units AS BIGINT) AS top_units,
       list_sort(list(u.category)) AS tied_categories, min(u.category) AS winner
FROM units u JOIN tops t ON u.zip = t.zip AND u.total = t.top_units
GROUP BY u.zip, t.top_units
HAVING count(*) >= 2
