-- Header rows of the live ledger: tickets from 2021-01-01 on, no upper bound.
SELECT
    upper(rtrim(store_code)) AS store_code,
    upper(rtrim(sale_code)) AS sale_code,
    upper(rtrim(series)) AS series,
    upper(rtrim(customer_code)) AS customer_code,
    upper(rtrim(seller_code)) AS seller_code,
    sold_at AS sold_at,
    CAST(net_amount AS DECIMAL(18,2)) AS gross_total,
    CAST(return_amount AS DECIMAL(18,2)) AS return_total,
    CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total,
    CAST(gross_qty AS INTEGER) AS gross_qty,
    CAST(return_qty AS INTEGER) AS return_qty,
    CAST(net_qty AS INTEGER) AS net_qty,
    CAST(cost AS DECIMAL(18,2)) AS cost_total,
    CAST(return_cost AS DECIMAL(18,2)) AS return_cost_total,
    CAST(freight AS DECIMAL(18,2)) AS freight,
    CAST(NULL AS VARCHAR) AS product_code,
    CAST(0 AS DECIMAL(18,2)) AS item_qty,
    CAST(0 AS DECIMAL(18,2)) AS item_amount,
    CAST(0 AS DECIMAL(18,2)) AS item_cost,
    CAST(0 AS DECIMAL(18,2)) AS item_return_qty,
    CAST(0 AS DECIMAL(18,2)) AS item_return_amount,
    CAST(0 AS DECIMAL(18,2)) AS item_return_cost
FROM tickets
WHERE sold_at >= TIMESTAMP '2021-01-01 00:00:00'
