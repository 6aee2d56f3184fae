-- Ticket header sums per normalised store and exact sale time since 2020-01-01.
SELECT upper(rtrim(store_code)) AS store_code, sold_at,
       CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross_amount,
       CAST(sum(return_amount) AS DECIMAL(38,2)) AS return_amount,
       CAST(sum(discount_amount) AS DECIMAL(38,2)) AS discount_amount,
       CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_amount,
       CAST(sum(gross_qty) AS BIGINT) AS gross_qty,
       CAST(sum(return_qty) AS BIGINT) AS return_qty,
       CAST(sum(net_qty) AS BIGINT) AS net_qty
FROM tickets
WHERE sold_at >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
