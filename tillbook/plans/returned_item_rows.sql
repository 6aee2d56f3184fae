-- Returned-line rows: returns dated 2021-01-01 on paired with headers of the same raw codes and date.
SELECT
    upper(rtrim(t.store_code)) AS store_code,
    upper(rtrim(t.sale_code)) AS sale_code,
    upper(rtrim(t.series)) AS series,
    upper(rtrim(t.customer_code)) AS customer_code,
    upper(rtrim(t.seller_code)) AS seller_code,
    t.sold_at AS sold_at,
    CAST(0 AS DECIMAL(18,2)) AS gross_total,
    CAST(0 AS DECIMAL(18,2)) AS return_total,
    CAST(0 AS DECIMAL(18,2)) AS net_total,
    CAST(0 AS INTEGER) AS gross_qty,
    CAST(0 AS INTEGER) AS return_qty,
    CAST(0 AS INTEGER) AS net_qty,
    CAST(0 AS DECIMAL(18,2)) AS cost_total,
    CAST(0 AS DECIMAL(18,2)) AS return_cost_total,
    CAST(0 AS DECIMAL(18,2)) AS freight,
    upper(rtrim(l.product_code)) AS product_code,
    CAST(0 AS DECIMAL(18,2)) AS item_qty,
    CAST(0 AS DECIMAL(18,2)) AS item_amount,
    CAST(0 AS DECIMAL(18,2)) AS item_cost,
    CAST(l.qty AS DECIMAL(18,2)) AS item_return_qty,
    CAST(l.amount AS DECIMAL(18,2)) AS item_return_amount,
    CAST(l.cost AS DECIMAL(18,2)) AS item_return_cost
FROM ticket_returns AS l
JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code AND CAST(t.sold_at AS DATE) = CAST(l.line_at AS DATE)
WHERE CAST(l.line_at AS DATE) >= DATE '2021-01-01'
