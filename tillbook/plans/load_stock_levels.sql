-- One stock_levels row per key (NULL keys equal), the first by the stated order, stamped with the load time.
SELECT * EXCLUDE (rn), TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_code, product_code, warehouse_code ORDER BY qty ASC NULLS LAST, last_cost ASC NULLS LAST, last_issue_at ASC NULLS LAST, last_receipt_at ASC NULLS LAST, first_receipt_at ASC NULLS LAST) AS rn FROM stock_levels
) WHERE rn = 1
