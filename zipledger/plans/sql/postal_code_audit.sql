-- Postal code formats per table and country code.
WITH codes AS (
    SELECT 'dim_geography' AS table_name, country_region_code, postal_code FROM dim_geography
    UNION ALL
    SELECT 'postal_address', country_region_code, postal_code FROM postal_address
)
SELECT table_name, country_region_code,
       CASE WHEN postal_code IS NULL THEN 'null'
            WHEN postal_code = '' THEN 'empty'
            WHEN regexp_matches(postal_code, '^\s|\s$') THEN 'padded'
            WHEN regexp_matches(postal_code, '^[0-9]{5}$') THEN 'zip5'
            WHEN regexp_matches(postal_code, '^[0-9]{5}-[0-9]{4}$') THEN 'zip9_dash'
            WHEN regexp_matches(postal_code, '^[0-9]{9}$') THEN 'zip9'
            WHEN regexp_matches(postal_code, '^[0-9]{1,4}$') THEN 'short'
            ELSE 'other' END AS pattern,
       count(*) AS rows
FROM codes
GROUP BY ALL
