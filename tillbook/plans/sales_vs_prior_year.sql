-- Revenue per store and date beside that of 364 days earlier, with running totals of the year.
WITH walk AS (
    SELECT regexp_replace(services_code, '^#', '') AS salon_code, min(regexp_replace(retail_code, '^#', '')) AS retail_code
    FROM store_register WHERE services_code IS NOT NULL GROUP BY 1
),
rows AS (
    SELECT upper(rtrim(store_code)) AS store_code, CAST(sold_at AS DATE) AS date, net_amount - return_amount AS revenue
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
    UNION ALL
    SELECT w.retail_code, CAST(s.ts AS DATE), s.billed
    FROM (SELECT store_code, CASE WHEN regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS ts,
                 TRY_CAST(replace(replace(billed_amount, '.', ''), ',', '.') AS DECIMAL(18,2)) AS billed FROM service_tickets) AS s
    LEFT JOIN walk AS w ON w.salon_code = s.store_code WHERE s.ts IS NOT NULL
),
daily AS (SELECT store_code, date, coalesce(sum(revenue), 0) AS revenue FROM rows WHERE date < DATE '2025-01-01' GROUP BY 1, 2),
dates AS (SELECT store_code, date FROM daily UNION SELECT store_code, date + 364 FROM daily WHERE date + 364 < DATE '2025-01-01'),
sides AS (
    SELECT d.store_code, d.date, coalesce(n.revenue, 0) AS revenue, coalesce(p.revenue, 0) AS prior_revenue
    FROM dates AS d
    LEFT JOIN daily AS n ON n.store_code IS NOT DISTINCT FROM d.store_code AND n.date = d.date
    LEFT JOIN daily AS p ON p.store_code IS NOT DISTINCT FROM d.store_code AND p.date = d.date - 364
),
run AS (
    SELECT *, sum(revenue) OVER year AS revenue_ytd, sum(prior_revenue) OVER year AS prior_revenue_ytd FROM sides
    WINDOW year AS (PARTITION BY store_code, year(date) ORDER BY date)
)
SELECT *, CASE WHEN prior_revenue_ytd > 0 THEN CAST(revenue_ytd AS DOUBLE) / CAST(prior_revenue_ytd AS DOUBLE) - 1 END AS growth_ytd FROM run
