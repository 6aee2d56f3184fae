-- Every date with a retail or salon sale, plus as_of, with weekday, prior-year date and year-to-date flags.
WITH dates AS (
    SELECT DISTINCT d FROM (
        SELECT CAST(sold_at AS DATE) AS d FROM tickets WHERE sold_at >= TIMESTAMP '2019-01-01 00:00:00'
        UNION ALL
        SELECT CAST(CASE WHEN regexp_full_match(sold_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS DATE) FROM service_tickets
        UNION ALL
        SELECT DATE '2025-01-01'
    ) WHERE d IS NOT NULL
)
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS weekday, CAST(d - INTERVAL 364 DAY AS DATE) AS prior_year_date,
       month(d) * 100 + day(d) < 101 AS ytd, month(d) * 100 + day(d) <= 101 AS ytt
FROM dates
