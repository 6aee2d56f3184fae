-- Sales whose tickets and payments differ by more than 5 cents or lack one side.
WITH due AS (SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(sale_code)) AS sale_code, sum(net_amount) AS ticket_amount FROM tickets GROUP BY ALL),
paid AS (SELECT upper(rtrim(store_code)) AS store_code, upper(rtrim(entry_code)) AS sale_code, sum(amount) AS paid_amount FROM card_payments GROUP BY ALL)
SELECT store_code, sale_code, CAST(ticket_amount AS DECIMAL(38,2)) AS ticket_amount, CAST(paid_amount AS DECIMAL(38,2)) AS paid_amount,
       CAST(coalesce(paid_amount, 0) - coalesce(ticket_amount, 0) AS DECIMAL(38,2)) AS difference
FROM due FULL JOIN paid USING (store_code, sale_code)
WHERE ticket_amount IS NULL OR paid_amount IS NULL OR abs(paid_amount - ticket_amount) > 0.05
