-- Header sales and net value per month and ticket value band.
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, CASE WHEN net_total >= 500 THEN 7 WHEN net_total >= 250 THEN 6 WHEN net_total >= 100 THEN 5 WHEN net_total >= 75 THEN 4
         WHEN net_total >= 50 THEN 3 WHEN net_total >= 25 THEN 2 WHEN net_total >= 0 THEN 1 END AS value_band,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(net_total) AS DECIMAL(38,2)) AS net_value
FROM sales GROUP BY 1, 2
