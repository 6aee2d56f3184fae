-- Cells of the salon exports that are missing, unreadable or misread.
WITH stores AS (SELECT DISTINCT regexp_replace(services_code, '^#', '') AS code FROM store_register WHERE services_code IS NOT NULL),
cells AS (
    SELECT 'service_tickets' AS export, store_code, sale_code, unnest([
        {'c': 'store_code', 'v': store_code, 'k': 'store'}, {'c': 'sold_at', 'v': sold_at, 'k': 'time'}, {'c': 'qty', 'v': qty, 'k': 'whole'},
        {'c': 'billed_amount', 'v': billed_amount, 'k': 'money'}, {'c': 'commission', 'v': commission, 'k': 'money'},
        {'c': 'discount', 'v': discount, 'k': 'money'}]) AS cell FROM service_tickets
    UNION ALL
    SELECT 'service_payments', store_code, entry_code, unnest([
        {'c': 'store_code', 'v': store_code, 'k': 'store'}, {'c': 'posted_at', 'v': posted_at, 'k': 'time'},
        {'c': 'instalments', 'v': instalments, 'k': 'whole'}, {'c': 'amount', 'v': amount, 'k': 'money'}]) FROM service_payments
),
read AS (
    SELECT export, store_code, sale_code, cell.c AS column_name, cell.v AS value, cell.k AS kind,
           TRY_CAST(replace(replace(cell.v, '.', ''), ',', '.') AS DECIMAL(18,2)) AS money FROM cells
),
judged AS (
    SELECT *, CASE
        WHEN value IS NULL OR trim(value) = '' THEN 'missing'
        WHEN kind = 'store' AND value NOT IN (SELECT code FROM stores) THEN 'unknown_store'
        WHEN kind = 'time' AND (NOT regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'unreadable'
        WHEN kind = 'whole' AND NOT regexp_full_match(value, '\s*[+-]?\d+\s*') THEN 'unreadable'
        WHEN kind = 'money' AND money IS NULL THEN 'unreadable'
        WHEN kind = 'money' AND money <> 0 AND NOT contains(value, ',') AND regexp_matches(value, '\.\d{1,2}$') THEN 'decimal_point' END AS problem
    FROM read
)
SELECT export, store_code, sale_code, column_name, value, problem FROM judged WHERE problem IS NOT NULL
