-- Latest purchase time per customer and register store name (NULL name is one group).
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
),
stores AS (
    SELECT regexp_replace(retail_code, '^#', '') AS store_code, upper(rtrim(name)) AS store_name FROM store_register
)
SELECT s.customer_code, st.store_name, max(s.sold_at) AS last_purchase_at
FROM sales AS s LEFT JOIN stores AS st ON st.store_code = s.store_code
WHERE s.customer_code IS NOT NULL
GROUP BY 1, 2
