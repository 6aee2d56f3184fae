-- Warehouses that hold stock or stand in the register, and the default one.
WITH names AS (
    SELECT upper(trim(code)) AS warehouse_code, nullif(upper(trim(name)), '') AS name FROM registers WHERE kind = 'WAREHOUSE' AND trim(name) <> ''
    UNION ALL SELECT coalesce(upper(trim(warehouse_code)), '0'), NULL FROM stock_levels WHERE qty <> 0
    UNION ALL SELECT '0', 'N/A'
)
SELECT warehouse_code, coalesce(min(name), 'N/A') AS warehouse_name FROM names GROUP BY warehouse_code
