-- Next month's target per store and manager-owned account: mean invoice amount, rounded half up to cents.
WITH rows AS (
    SELECT p.store_code, p.account_code, p.invoice_amount
    FROM payables AS p JOIN (SELECT DISTINCT code FROM accounts WHERE manager_flag = 'S') AS a
        ON a.code = p.account_code
    WHERE p.due_at >= TIMESTAMP '2024-07-01 00:00:00'
),
agg AS (
    SELECT store_code, account_code, CAST(sum(invoice_amount * 100) AS HUGEINT) AS cents, count(*) AS n
    FROM rows GROUP BY 1, 2
)
SELECT store_code || '|2025-02-01|' || CAST(account_code AS VARCHAR) AS target_id, store_code, account_code,
       DATE '2025-02-01' AS month,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 AS DECIMAL(18,2)) AS target
FROM agg
