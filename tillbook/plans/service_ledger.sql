-- Salon export rows as ledger rows with the retail store code, parsed money and source-tagged keys.
WITH walk AS (
    SELECT regexp_replace(services_code, '^#', '') AS salon_code, regexp_replace(retail_code, '^#', '') AS retail_code
    FROM store_register WHERE services_code IS NOT NULL
),
s AS (
    SELECT st.*, CASE WHEN regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS ts, TRY_CAST(replace(replace(billed_amount, '.', ''), ',', '.') AS DECIMAL(18,2)) AS billed, TRY_CAST(replace(replace(commission, '.', ''), ',', '.') AS DECIMAL(18,2)) AS comm,
           TRY_CAST(replace(replace(discount, '.', ''), ',', '.') AS DECIMAL(18,2)) AS disc, TRY_CAST(qty AS DECIMAL(18,2)) AS q
    FROM service_tickets AS st
)
SELECT
    w.retail_code AS store_code, s.sale_code, s.series, s.customer_code, s.professional_code AS seller_code,
    s.service_code AS product_code, CAST(s.ts AS TIMESTAMP) AS sold_at, CAST(hour(s.ts) AS INTEGER) AS hour,
    CAST(date_trunc('month', s.ts) AS DATE) AS month,
    s.billed AS gross_total, s.billed AS net_total, s.comm AS cost_total,
    CAST(trunc(s.q) AS INTEGER) AS gross_qty, CAST(trunc(s.q) AS INTEGER) AS net_qty, s.q AS item_qty,
    s.billed AS item_amount, s.comm AS item_cost, s.disc AS discount_total,
    CASE WHEN s.billed >= 500 THEN 7 WHEN s.billed >= 250 THEN 6 WHEN s.billed >= 100 THEN 5 WHEN s.billed >= 75 THEN 4
         WHEN s.billed >= 50 THEN 3 WHEN s.billed >= 25 THEN 2 WHEN s.billed >= 0 THEN 1 END AS value_band,
    s.sale_code || '-' || s.store_code || '-' || s.sold_at AS sale_uid,
    'SERVICES||' || s.customer_code AS customer_key,
    'SERVICES||' || s.professional_code AS seller_key,
    'SERVICES||' || s.service_code AS product_key
FROM s LEFT JOIN walk AS w ON w.salon_code = s.store_code
