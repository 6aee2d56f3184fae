-- Days of stock per product and store at the pace of the last 90 days.
WITH held AS (SELECT upper(trim(product_code)) AS product_code, upper(trim(store_code)) AS store_code, sum(qty) AS q FROM stock_levels GROUP BY ALL),
sold AS (SELECT upper(trim(product_code)) AS product_code, upper(trim(store_code)) AS store_code, sum(qty) AS q FROM ticket_lines
         WHERE CAST(line_at AS DATE) BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY ALL)
SELECT product_code, store_code, CAST(coalesce(held.q, 0) AS DECIMAL(38,2)) AS on_hand, CAST(coalesce(sold.q, 0) AS DECIMAL(38,2)) AS units_sold,
       CASE WHEN sold.q > 0 THEN CAST(coalesce(held.q, 0) AS DOUBLE) * 90 / CAST(sold.q AS DOUBLE) END AS cover_days
FROM held FULL JOIN sold USING (product_code, store_code)
