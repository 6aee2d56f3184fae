-- Retail payment sums per posting and payment attributes, postings dated 2022-03-01 to 2025-01-01.
SELECT posted_at, terminal, entry_code, store_code, acquirer, payment_type, instalments, method, store_name,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM card_payments
WHERE CAST(posted_at AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2025-01-01'
GROUP BY posted_at, terminal, entry_code, store_code, acquirer, payment_type, instalments, method, store_name
