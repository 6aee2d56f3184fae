-- Needs for 30 days of sales per store, shared out from the distribution centre's stock (store 2).
WITH held AS (SELECT upper(trim(product_code)) AS product_code, upper(trim(store_code)) AS store_code, sum(qty) AS q FROM stock_levels GROUP BY ALL),
sold AS (SELECT upper(trim(product_code)) AS product_code, upper(trim(store_code)) AS store_code, sum(qty) AS q FROM ticket_lines
         WHERE CAST(line_at AS DATE) BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY ALL),
-- In hundredths of a unit, so that all arithmetic is whole.
cents AS (SELECT product_code, store_code, CAST(greatest(coalesce(held.q, 0), 0) * 100 AS BIGINT) AS held, CAST(coalesce(sold.q, 0) * 100 AS BIGINT) AS sold
          FROM held FULL JOIN sold USING (product_code, store_code)),
centre AS (SELECT product_code, held // 100 AS dc_stock FROM cents WHERE store_code = '2'),
needs AS (SELECT product_code, store_code, (sold - 3 * held + 299) // 300 AS need FROM cents WHERE store_code <> '2' AND sold > 3 * held),
totals AS (SELECT product_code, CAST(sum(need) AS BIGINT) AS total FROM needs GROUP BY 1),
plan AS (SELECT product_code, store_code, need, coalesce(dc_stock, 0) AS dc_stock, total
         FROM needs JOIN totals USING (product_code) LEFT JOIN centre USING (product_code))
SELECT product_code, store_code, need, dc_stock, least(need, need * dc_stock // total) AS transfer, need - least(need, need * dc_stock // total) AS purchase
FROM plan
