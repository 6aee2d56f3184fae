-- Retail payments summed per posting time and attributes, then every salon payment with its text cells read.
WITH walk AS (
    SELECT regexp_replace(services_code, '^#', '') AS salon_code, min(regexp_replace(retail_code, '^#', '')) AS retail_code
    FROM store_register WHERE services_code IS NOT NULL GROUP BY 1
)
SELECT 'RETAIL' AS source_system, CAST(posted_at AS DATE) AS posted_on, terminal, entry_code, store_code, acquirer, payment_type,
       instalments, method, store_name, upper(rtrim(store_code)) AS store_key, sum(amount) AS amount
FROM card_payments WHERE CAST(posted_at AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2025-01-01'
GROUP BY posted_at, terminal, entry_code, store_code, acquirer, payment_type, instalments, method, store_name
UNION ALL
SELECT 'SERVICES', CAST(CASE WHEN regexp_full_match(posted_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                             THEN try_strptime(posted_at, '%Y-%m-%d %H:%M:%S') END AS DATE),
       terminal, entry_code, store_code, acquirer, payment_type, TRY_CAST(instalments AS INTEGER), method, '', retail_code,
       TRY_CAST(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(18,2))
FROM service_payments LEFT JOIN walk ON salon_code = store_code
