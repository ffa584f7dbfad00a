-- Buyer business keys that are missing, malformed or shared across rows.
WITH keys AS (
    SELECT 'dim_customer' AS table_name, customer_alternate_key AS alternate_key FROM dim_customer
    UNION ALL
    SELECT 'dim_reseller', reseller_alternate_key FROM dim_reseller
), per_table AS (
    SELECT table_name, alternate_key, count(*) AS rows FROM keys GROUP BY ALL
), per_key AS (
    SELECT alternate_key, count(*) AS total FROM keys WHERE alternate_key IS NOT NULL GROUP BY ALL
)
SELECT p.table_name, p.alternate_key,
       CASE WHEN p.alternate_key IS NULL THEN 'null'
            WHEN NOT regexp_matches(p.alternate_key, '^AC[0-9]{12}$') THEN 'bad_format'
            WHEN k.total > 1 THEN 'shared' END AS problem,
       p.rows
FROM per_table p LEFT JOIN per_key k ON p.alternate_key = k.alternate_key
WHERE p.alternate_key IS NULL OR NOT regexp_matches(p.alternate_key, '^AC[0-9]{12}$') OR k.total > 1
