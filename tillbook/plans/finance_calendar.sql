-- Months with a retail or salon sale, when the chart of accounts budgets at least one group.
WITH walk AS (
    SELECT regexp_replace(services_code, '^#', '') AS salon_code, regexp_replace(retail_code, '^#', '') AS retail_code
    FROM store_register WHERE services_code IS NOT NULL
),
retail AS (
    SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, upper(rtrim(store_code)) AS store_code,
           net_amount - return_amount AS revenue, cost
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
),
salon AS (
    SELECT CAST(date_trunc('month', s.ts) AS DATE) AS month, w.retail_code AS store_code, s.billed, s.commission
    FROM (SELECT store_code, CASE WHEN regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS ts, TRY_CAST(replace(replace(billed_amount, '.', ''), ',', '.') AS DECIMAL(18,2)) AS billed, TRY_CAST(replace(replace(commission, '.', ''), ',', '.') AS DECIMAL(18,2)) AS commission
          FROM service_tickets) AS s
    LEFT JOIN walk AS w ON w.salon_code = s.store_code
    WHERE s.ts IS NOT NULL
)
SELECT DISTINCT month FROM (SELECT month FROM retail UNION ALL SELECT month FROM salon)
WHERE EXISTS (SELECT 1 FROM accounts WHERE budget_pct IS NOT NULL)
