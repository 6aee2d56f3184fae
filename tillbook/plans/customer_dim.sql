-- The customer dimension: scored retail customers, then the salon register with placeholders for what it lacks.
WITH sales AS (
    SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code,
           upper(rtrim(customer_code)) AS customer_code, upper(rtrim(seller_code)) AS seller_code,
           sold_at, net_amount, return_amount, cost, CAST(net_amount - return_amount AS DECIMAL(18,2)) AS net_total
    FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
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
last_sale AS (SELECT customer_code, max(sold_at) AS last_at FROM sales GROUP BY customer_code),
base AS (
    SELECT p.customer_code,
           CAST(DATE '2025-01-01' - CAST(l.last_at AS DATE) AS INTEGER) AS recency_days,
           CAST(coalesce(t.frequency, 0) AS BIGINT) AS frequency,
           coalesce(t.avg_ticket, 0.0) AS avg_ticket,
           CAST(trunc((CASE
        WHEN born_at IS NULL THEN NULL
        WHEN day(born_at) = 1 THEN CAST((2025 * 12 + 1) - (year(born_at) * 12 + month(born_at)) AS DOUBLE)
        ELSE round(((2025 * 12 + 1) - (year(born_at) * 12 + month(born_at)))
                   + ((1 - day(born_at)) * 86400.0 - (epoch(born_at) - epoch(date_trunc('day', born_at))))
                     / (31 * 86400.0), 8)
    END) / 12) AS INTEGER) AS age
    FROM shopper AS p
    LEFT JOIN last_sale AS l ON l.customer_code = p.customer_code
    LEFT JOIN recent_activity AS t ON t.customer_code = p.customer_code
),
scores AS (
    SELECT customer_code, recency_days,
           CASE WHEN recency_days BETWEEN 0 AND 30 THEN 1 WHEN recency_days BETWEEN 31 AND 60 THEN 2
                WHEN recency_days BETWEEN 61 AND 120 THEN 3 WHEN recency_days BETWEEN 121 AND 180 THEN 4
                WHEN recency_days BETWEEN 181 AND 365 THEN 5 ELSE 6 END AS recency_band,
           frequency,
           CASE WHEN frequency BETWEEN 1 AND 6 THEN CAST(frequency AS INTEGER) WHEN frequency BETWEEN 7 AND 9 THEN 7
                WHEN frequency BETWEEN 10 AND 12 THEN 8 WHEN frequency > 12 THEN 9 ELSE 0 END AS frequency_band,
           avg_ticket,
           coalesce(recency_days BETWEEN 0 AND 365, false) AS active,
           CAST(frequency AS DOUBLE) * avg_ticket / CAST(nullif(recency_days + 1, 0) AS DOUBLE) AS score,
           age,
           CASE WHEN age BETWEEN 0 AND 18 THEN 1 WHEN age BETWEEN 19 AND 25 THEN 2 WHEN age BETWEEN 26 AND 35 THEN 3
                WHEN age BETWEEN 36 AND 45 THEN 4 WHEN age BETWEEN 46 AND 55 THEN 5 WHEN age BETWEEN 56 AND 65 THEN 6
                WHEN age > 65 THEN 7 ELSE 0 END AS age_band
    FROM base
),
stores AS (
    SELECT regexp_replace(retail_code, '^#', '') AS store_code, upper(rtrim(name)) AS store_name FROM store_register
),
last_store AS (
    SELECT customer_code, sold_at AS last_purchase_at, store_name AS last_store_name FROM (
        SELECT s.customer_code, s.sold_at, st.store_name,
               row_number() OVER (PARTITION BY s.customer_code ORDER BY s.sold_at DESC, st.store_name ASC NULLS LAST) AS rn
        FROM sales AS s LEFT JOIN stores AS st ON st.store_code = s.store_code
        WHERE s.customer_code IS NOT NULL
    ) WHERE rn = 1
),
contact AS (
    SELECT customer_code AS code, [replace(trim(phone), '-', ''), replace(trim(mobile), '-', '')] AS numbers FROM shopper
),
salon AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY name ASC NULLS LAST, sex ASC NULLS LAST,
        city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone_area ASC NULLS LAST, phone ASC NULLS LAST,
        mobile_area ASC NULLS LAST, mobile ASC NULLS LAST, email ASC NULLS LAST, signup_store ASC NULLS LAST,
        signed_up_at ASC NULLS LAST, born_at ASC NULLS LAST) AS rn FROM service_customers) WHERE rn = 1
)
SELECT 'RETAIL||' || p.customer_code AS customer_key, 'RETAIL' AS source_system, p.customer_code, upper(name) AS name,
       upper(sex) AS sex, upper(city) AS city, upper(state) AS state,
       CASE WHEN upper(country) = 'BRASIL' THEN 'BRAZIL' ELSE country END AS country, phone_area, phone, mobile_area, mobile,
       upper(email) AS email, signed_up_at, born_at, upper(type_code) AS type_code, upper(rtrim(signup_store)) AS signup_store,
       age, age_band, last_purchase_at, last_store_name, recency_days, frequency, recency_band, frequency_band, avg_ticket,
       CASE WHEN upper(type_code) = 'TRUE' THEN 'PESSOA JURIDICA' ELSE 'PESSOA FISICA' END AS customer_type,
       CASE upper(sex) WHEN 'M' THEN 'MASCULINO' WHEN 'F' THEN 'FEMININO' ELSE 'NÃO INFORMADO' END AS gender,
       active, score, CAST(month(born_at) AS INTEGER) AS birth_month, CAST(day(born_at) AS INTEGER) AS birth_day,
       coalesce(email LIKE '%@%' AND email LIKE '%.%' AND NOT email ILIKE '%lumora%', false) AS email_ok,
       len(list_filter(numbers, lambda n: length(n) BETWEEN 8 AND 9)) > 0 AS phone_ok,
       len(list_filter(numbers, lambda n: length(n) BETWEEN 8 AND 9 AND n[1] IN ('7', '8', '9'))) > 0 AS mobile_ok,
       coalesce(regexp_matches(trim(name), '^[^ ]{2,} [^ ]{2,}'), false) AS full_name_ok,
       coalesce(length(trim(city)) > 2 AND length(trim(state)) > 1, false) AS address_ok
FROM shopper AS p JOIN scores USING (customer_code) JOIN contact AS c ON c.code = p.customer_code
LEFT JOIN last_store AS l ON l.customer_code = p.customer_code
UNION ALL
SELECT 'SERVICES||' || code, 'SERVICES', code, name, sex, city, state, country, phone_area, phone, mobile_area, mobile, email,
       signed_up_at, born_at, ' ', signup_store, 0, 0, NULL, ' ', 0, 0, 0, 0, 0, ' ', ' ', NULL, 0, 0, 0, NULL, NULL, NULL, NULL, NULL
FROM salon
