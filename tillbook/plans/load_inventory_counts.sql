-- One inventory_counts row per key (NULL keys equal), the first by the stated order, stamped with the load time.
SELECT * EXCLUDE (rn), TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_group, product_class, product_code, counted_at ORDER BY store_group ASC NULLS LAST, product_class ASC NULLS LAST, product_code ASC NULLS LAST, counted_at ASC NULLS LAST) AS rn FROM inventory_counts
) WHERE rn = 1
