-- Suppliers of the register and of the product master, and the generic one of the salon's services.
WITH register AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_code ORDER BY supplier_name ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
        status ASC NULLS LAST, registered_at ASC NULLS LAST) AS rn
    FROM (SELECT upper(rtrim(code)) AS supplier_code, upper(name) AS supplier_name, city, state, upper(status) AS status, registered_at
          FROM registers WHERE kind = 'SUPPLIER')
),
codes AS (SELECT upper(rtrim(supplier_code)) AS supplier_code FROM products UNION SELECT supplier_code FROM register)
SELECT 'RETAIL||' || supplier_code AS supplier_key, 'RETAIL' AS source_system, supplier_code, supplier_name, city, state, status, registered_at
FROM codes LEFT JOIN (SELECT * FROM register WHERE rn = 1) USING (supplier_code) WHERE supplier_code IS NOT NULL
UNION ALL SELECT 'SERVICES||GENERICO', 'SERVICES', 'GENERICO', NULL, NULL, NULL, NULL, NULL
