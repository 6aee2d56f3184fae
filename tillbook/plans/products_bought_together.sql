WITH baskets AS (
    SELECT DISTINCT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(product_code)) AS product_code
    FROM ticket_lines
), sizes AS (
    SELECT product_code, count(*) AS tickets FROM baskets GROUP BY product_code
), pairs AS (
    SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS tickets
    FROM baskets a JOIN baskets b USING (store_code, sale_code)
    WHERE a.product_code < b.product_code
    GROUP BY ALL
)
SELECT p.product_a, p.product_b, p.tickets, a.tickets AS tickets_a, b.tickets AS tickets_b,
       p.tickets::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT store_code, sale_code FROM baskets))
           / (a.tickets::DOUBLE * b.tickets) AS lift
FROM pairs p
JOIN sizes a ON a.product_code = p.product_a
JOIN sizes b ON b.product_code = p.product_b
