-- Net amount per distinct sale code per customer from 2024-01-02 on.
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
),
recent_activity AS (
    SELECT customer_code, CAST(count(DISTINCT sale_code) AS BIGINT) AS frequency,
           CAST(sum(net_amount) AS DOUBLE) / CAST(count(DISTINCT sale_code) AS DOUBLE) AS avg_ticket
    FROM sales WHERE sold_at >= TIMESTAMP '2024-01-02 00:00:00'
    GROUP BY customer_code
)
SELECT customer_code, avg_ticket FROM recent_activity
