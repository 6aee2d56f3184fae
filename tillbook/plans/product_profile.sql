-- Cleaned products with first ledger sale, days since then and a code-name label.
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
first AS (SELECT product_code, min(sold_at) AS first_sale_at FROM ledger_lines GROUP BY 1)
SELECT upper(rtrim(p.code)) AS code, upper(p.name) AS name, upper(p.category) AS category,
       upper(p.subcategory) AS subcategory, upper(p.brand) AS brand, upper(p.supplier_code) AS supplier_code,
       f.first_sale_at, CAST(DATE '2025-01-01' - CAST(f.first_sale_at AS DATE) AS INTEGER) AS days_since_first_sale,
       upper(rtrim(p.code)) || ' - ' || upper(p.name) AS label
FROM products AS p LEFT JOIN first AS f ON f.product_code = upper(rtrim(p.code))
