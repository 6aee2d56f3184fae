-- Tickets and revenue per seller key and month: retail ticket headers and salon services.
WITH rows AS (
    SELECT 'RETAIL||' || upper(rtrim(seller_code)) AS seller_key, CAST(date_trunc('month', sold_at) AS DATE) AS month,
           upper(rtrim(store_code)) || '|' || upper(rtrim(sale_code)) AS ticket,
           CAST(net_amount - return_amount AS DECIMAL(18,2)) AS revenue
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00' AND seller_code IS NOT NULL
    UNION ALL
    SELECT 'SERVICES||' || s.professional_code, CAST(date_trunc('month', s.ts) AS DATE),
           s.store_code || '|' || s.sale_code,
           TRY_CAST(replace(replace(s.billed_amount, '.', ''), ',', '.') AS DECIMAL(18,2))
    FROM (SELECT *, CASE WHEN regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS ts
          FROM service_tickets) AS s
    WHERE s.professional_code IS NOT NULL AND s.ts IS NOT NULL
)
SELECT seller_key, month, CAST(count(DISTINCT ticket) AS BIGINT) AS tickets, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM rows GROUP BY 1, 2
