-- Retail revenue and cost per month and normalised store of ticket headers from 2019-01-01 on.
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, upper(rtrim(store_code)) AS store_code,
       CAST(sum(net_amount - return_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(cost) AS DECIMAL(38,2)) AS cogs
FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2
