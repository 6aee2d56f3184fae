-- Row count per archive slice and in total; every slice listed, 0 when empty.
WITH archive AS (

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
    CAST(0 AS DECIMAL(18,2)) AS item_return_cost,
    'header' AS row_kind
FROM tickets
WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00' AND sold_at < TIMESTAMP '2021-01-01 00:00:00'
UNION ALL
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
    CAST(l.qty AS DECIMAL(18,2)) AS item_qty,
    CAST(l.amount AS DECIMAL(18,2)) AS item_amount,
    CAST(l.cost AS DECIMAL(18,2)) AS item_cost,
    CAST(0 AS DECIMAL(18,2)) AS item_return_qty,
    CAST(0 AS DECIMAL(18,2)) AS item_return_amount,
    CAST(0 AS DECIMAL(18,2)) AS item_return_cost,
    'item' AS row_kind
FROM ticket_lines AS l
JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code AND t.sold_at = l.line_at
WHERE l.line_at >= TIMESTAMP '2019-01-01 00:00:00' AND l.line_at < TIMESTAMP '2021-01-01 00:00:00'
UNION ALL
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
    CAST(l.cost AS DECIMAL(18,2)) AS item_return_cost,
    'return' AS row_kind
FROM ticket_returns AS l
JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code AND t.sold_at = l.line_at
WHERE l.line_at >= TIMESTAMP '2019-01-01 00:00:00' AND l.line_at < TIMESTAMP '2021-01-01 00:00:00'

),
labelled AS (
    SELECT CASE
        WHEN row_kind = 'header' THEN 'headers_' || CAST(year(sold_at) AS VARCHAR)
        WHEN row_kind = 'item' AND year(sold_at) = 2020 THEN
            CASE WHEN month(sold_at) <= 6 THEN 'items_2020_h1' ELSE 'items_2020_h2' END
        WHEN row_kind = 'item' THEN 'items_' || CAST(year(sold_at) AS VARCHAR)
        ELSE 'returns_' || CAST(year(sold_at) AS VARCHAR)
    END AS slice
    FROM archive
),
names(slice) AS (
    VALUES ('headers_2019'), ('headers_2020'), ('items_2019'), ('items_2020_h1'), ('items_2020_h2'),
           ('returns_2019'), ('returns_2020')
),
per_slice AS (
    SELECT n.slice, CAST(count(l.slice) AS BIGINT) AS row_count
    FROM names AS n LEFT JOIN labelled AS l ON l.slice = n.slice
    GROUP BY n.slice
)
SELECT slice, row_count FROM per_slice
UNION ALL
SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM per_slice
