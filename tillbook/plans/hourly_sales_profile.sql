-- Header sales and net value per store, ISO weekday and hour.
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
)
SELECT store_code, CAST(isodow(sold_at) AS INTEGER) AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(net_total) AS DECIMAL(38,2)) AS net_value
FROM sales GROUP BY 1, 2, 3
