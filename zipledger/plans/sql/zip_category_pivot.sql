-- Units per category as columns, one row per ZIP; 0 where a category has none.
SELECT zip AS ZipCode,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Cycles'), 0) AS BIGINT) AS cycles,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Components'), 0) AS BIGINT) AS components,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Apparel'), 0) AS BIGINT) AS apparel,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Gear'), 0) AS BIGINT) AS gear,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Trail & Camp'), 0) AS BIGINT) AS trail_camp,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Nutrition'), 0) AS BIGINT) AS nutrition,
       CAST(coalesce(sum(qty) FILTER (WHERE category = 'Clearance'), 0) AS BIGINT) AS clearance
FROM combined_lines
WHERE zip IS NOT NULL
GROUP BY zip
