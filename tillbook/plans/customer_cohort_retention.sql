-- Buyers per month of first purchase and months since.
WITH sales AS (SELECT upper(rtrim(customer_code)) AS customer, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM tickets
               WHERE sold_at >= TIMESTAMP '2019-01-01' AND sold_at < TIMESTAMP '2025-01-01' AND upper(rtrim(customer_code)) <> '1'),
first AS (SELECT customer, min(month) AS cohort FROM sales GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(DISTINCT customer) AS buyers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer) / any_value(cohort_size) AS retention
FROM sales JOIN first USING (customer) JOIN sizes USING (cohort) GROUP BY 1, 2
