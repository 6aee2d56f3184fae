-- Payment amount, postings and share of the store's month per payment type, postings 2022-03-01 to 2025-01-01.
WITH agg AS (
    SELECT store_code, CAST(date_trunc('month', posted_at) AS DATE) AS month, payment_type,
           CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(count(*) AS BIGINT) AS postings
    FROM card_payments
    WHERE CAST(posted_at AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2025-01-01'
    GROUP BY 1, 2, 3
)
SELECT store_code, month, payment_type, amount, postings,
       CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY store_code, month) AS DOUBLE), 0) AS share
FROM agg
