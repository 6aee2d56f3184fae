-- One profile per registered customer: attributes, age (rounded down), last purchase and store, activity.
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
),
stores AS (
    SELECT regexp_replace(retail_code, '^#', '') AS store_code, upper(rtrim(name)) AS store_name FROM store_register
),
shopper AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT s.*, upper(rtrim(code)) AS customer_code,
               row_number() OVER (PARTITION BY upper(rtrim(code)) ORDER BY code ASC NULLS LAST, name ASC NULLS LAST,
                   sex ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST,
                   phone_area ASC NULLS LAST, phone ASC NULLS LAST, mobile_area ASC NULLS LAST, mobile ASC NULLS LAST,
                   email ASC NULLS LAST, type_code ASC NULLS LAST, signup_store ASC NULLS LAST,
                   signed_up_at ASC NULLS LAST, born_at ASC NULLS LAST) AS rn
        FROM shoppers AS s
    ) WHERE rn = 1
),
recent_activity AS (
    SELECT customer_code, CAST(count(DISTINCT sale_code) AS BIGINT) AS frequency,
           CAST(sum(net_amount) AS DOUBLE) / CAST(count(DISTINCT sale_code) AS DOUBLE) AS avg_ticket
    FROM sales WHERE sold_at >= TIMESTAMP '2024-01-02 00:00:00'
    GROUP BY customer_code
),
last_sale AS (
    SELECT customer_code, sold_at AS last_purchase_at, store_name AS last_store_name FROM (
        SELECT s.customer_code, s.sold_at, st.store_name,
               row_number() OVER (PARTITION BY s.customer_code ORDER BY s.sold_at DESC, st.store_name ASC NULLS LAST) AS rn
        FROM sales AS s LEFT JOIN stores AS st ON st.store_code = s.store_code
        WHERE s.customer_code IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.customer_code, upper(p.name) AS name, upper(p.city) AS city, upper(p.state) AS state,
       CASE WHEN upper(p.country) = 'BRASIL' THEN 'BRAZIL' ELSE p.country END AS country,
       upper(p.email) AS email, p.born_at,
       CAST(floor((CASE
        WHEN born_at IS NULL THEN NULL
        WHEN day(born_at) = 1 THEN CAST((2025 * 12 + 1) - (year(born_at) * 12 + month(born_at)) AS DOUBLE)
        ELSE round(((2025 * 12 + 1) - (year(born_at) * 12 + month(born_at)))
                   + ((1 - day(born_at)) * 86400.0 - (epoch(born_at) - epoch(date_trunc('day', born_at))))
                     / (31 * 86400.0), 8)
    END) / 12) AS INTEGER) AS age,
       l.last_purchase_at, l.last_store_name,
       CAST(coalesce(t.frequency, 0) AS BIGINT) AS frequency, coalesce(t.avg_ticket, 0.0) AS avg_ticket
FROM shopper AS p
LEFT JOIN last_sale AS l ON l.customer_code = p.customer_code
LEFT JOIN recent_activity AS t ON t.customer_code = p.customer_code
