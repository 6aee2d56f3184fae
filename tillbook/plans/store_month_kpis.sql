-- Tickets, revenue and items sold per store and month, with their ratios.
WITH ledger AS (
    SELECT upper(rtrim(store_code)) AS store_code, CAST(date_trunc('month', sold_at) AS DATE) AS month,
           'header' AS row_kind, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total, NULL AS item_qty
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
    UNION ALL
    SELECT upper(rtrim(store_code)), CAST(date_trunc('month', line_at) AS DATE), 'item', NULL, CAST(qty AS DECIMAL(18,2))
    FROM ticket_lines WHERE line_at >= TIMESTAMP '2019-01-01 00:00:00'
),
agg AS (
    SELECT store_code, month,
           CAST(count(*) FILTER (WHERE row_kind = 'header') AS BIGINT) AS tickets,
           CAST(sum(net_total) FILTER (WHERE row_kind = 'header') AS DECIMAL(38,2)) AS revenue,
           CAST(sum(item_qty) FILTER (WHERE row_kind = 'item') AS DECIMAL(38,2)) AS items_sold
    FROM ledger GROUP BY 1, 2
)
SELECT store_code, month, tickets, revenue, items_sold,
       CAST(revenue AS DOUBLE) / CAST(nullif(tickets, 0) AS DOUBLE) AS avg_ticket,
       CAST(items_sold AS DOUBLE) / CAST(nullif(tickets, 0) AS DOUBLE) AS items_per_ticket
FROM agg
