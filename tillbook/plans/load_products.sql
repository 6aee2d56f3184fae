-- One products row per key (NULL keys equal), the first by the stated order, stamped with the load time.
SELECT * EXCLUDE (rn), TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST, collection ASC NULLS LAST, supplier_code ASC NULLS LAST, brand ASC NULLS LAST, line ASC NULLS LAST, buyer_code ASC NULLS LAST, barcode ASC NULLS LAST, last_cost ASC NULLS LAST) AS rn FROM products
) WHERE rn = 1
