-- Country and postal codes of places and addresses after repair, and whether that changed them.
WITH places AS (
    SELECT 'dim_geography' AS table_name, geography_key AS row_key, postal_code AS old_code,
           country_region_code AS old_country,
           country_region_code IS NULL AND english_country_region_name = 'United States' AS named_us
    FROM dim_geography
    UNION ALL
    SELECT 'postal_address', address_id, postal_code, country_region_code, false FROM postal_address
), countries AS (
    SELECT *, trim(old_code, ' ') AS code,
           CASE WHEN named_us OR trim(old_country, ' ') IN ('US', 'us', 'Us', 'uS') THEN 'US' ELSE old_country END
               AS country
    FROM places
), repaired AS (
    SELECT *,
           CASE WHEN country IS DISTINCT FROM 'US' THEN old_code
                WHEN regexp_full_match(code, '[0-9]{5}|[0-9]{9}|[0-9]{5}-[0-9]{4}') THEN left(code, 5)
                WHEN regexp_full_match(code, '[0-9]{1,4}') THEN lpad(code, 5, '0') END AS postal_code
    FROM countries
)
SELECT table_name, row_key, country AS country_region_code, postal_code,
       country IS DISTINCT FROM old_country OR left(postal_code, 5) IS DISTINCT FROM left(old_code, 5) AS changed
FROM repaired
