-- Budget per month, store and budget group: revenue base times the group's percentage.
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
),
base AS (
    SELECT month, store_code,
           CAST(coalesce(sum(r), 0) + coalesce(sum(s) - sum(c), 0) AS DECIMAL(38,2)) AS base
    FROM (
        SELECT month, store_code, revenue AS r, NULL AS s, NULL AS c FROM retail
        UNION ALL
        SELECT month, store_code, NULL, billed, commission FROM salon
    ) GROUP BY month, store_code
),
rates AS (
    SELECT DISTINCT group_code, trim(group_name) AS group_name, budget_pct FROM accounts WHERE budget_pct IS NOT NULL
)
SELECT b.month, b.store_code, CAST(r.group_code AS BIGINT) AS group_code, r.group_name, b.base,
       CAST(b.base AS DOUBLE) * CAST(r.budget_pct AS DOUBLE) / 100.0 AS budget
FROM base AS b CROSS JOIN rates AS r
