-- First and last ledger time per product; ticket headers form the NULL-product group.
WITH ledger_lines AS (
    SELECT upper(rtrim(l.product_code)) AS product_code, t.sold_at FROM ticket_lines AS l
    JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code
        AND CAST(t.sold_at AS DATE) = CAST(l.line_at AS DATE)
    WHERE CAST(l.line_at AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2025-01-01'
    UNION ALL
    SELECT upper(rtrim(l.product_code)), t.sold_at FROM ticket_returns AS l
    JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code
        AND CAST(t.sold_at AS DATE) = CAST(l.line_at AS DATE)
    WHERE CAST(l.line_at AS DATE) >= DATE '2021-01-01'
    UNION ALL
    SELECT upper(rtrim(l.product_code)), t.sold_at FROM ticket_lines AS l
    JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code AND t.sold_at = l.line_at
    WHERE l.line_at >= TIMESTAMP '2019-01-01 00:00:00' AND l.line_at < TIMESTAMP '2021-01-01 00:00:00'
    UNION ALL
    SELECT upper(rtrim(l.product_code)), t.sold_at FROM ticket_returns AS l
    JOIN tickets AS t ON t.store_code = l.store_code AND t.sale_code = l.sale_code AND t.sold_at = l.line_at
    WHERE l.line_at >= TIMESTAMP '2019-01-01 00:00:00' AND l.line_at < TIMESTAMP '2021-01-01 00:00:00'
),
rows AS (
    SELECT product_code, sold_at FROM ledger_lines
    UNION ALL
    SELECT CAST(NULL AS VARCHAR), sold_at FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
)
SELECT product_code, min(sold_at) AS first_sale_at, max(sold_at) AS last_sale_at FROM rows GROUP BY 1
