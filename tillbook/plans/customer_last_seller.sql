-- Seller of each customer's latest sale; ties take the smallest seller, NULLs last; NULL customers one group.
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
),
latest AS (SELECT customer_code, max(sold_at) AS last_purchase_at FROM sales GROUP BY customer_code)
SELECT l.customer_code, l.last_purchase_at, min(s.seller_code) AS seller_code
FROM latest AS l
JOIN sales AS s ON s.customer_code IS NOT DISTINCT FROM l.customer_code AND s.sold_at = l.last_purchase_at
GROUP BY 1, 2
