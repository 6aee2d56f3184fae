-- Sellers and professionals seen in sales or registers, with the smallest of a code's names and how many it has.
WITH names AS (
    SELECT CASE kind WHEN 'SELLER' THEN 'RETAIL' ELSE 'SERVICES' END AS source_system, upper(rtrim(code)) AS seller_code,
           nullif(upper(trim(name)), '') AS name
    FROM registers WHERE kind IN ('SELLER', 'PROFESSIONAL')
),
seen AS (
    SELECT 'RETAIL' AS source_system, upper(rtrim(seller_code)) AS seller_code, NULL AS name FROM tickets WHERE sold_at >= DATE '2019-01-01'
    UNION ALL SELECT 'SERVICES', professional_code, NULL FROM service_tickets
    UNION ALL SELECT * FROM names
)
SELECT source_system || '||' || seller_code AS seller_key, source_system, seller_code, min(name) AS seller_name, count(DISTINCT name) AS people
FROM seen WHERE seller_code IS NOT NULL GROUP BY source_system, seller_code
