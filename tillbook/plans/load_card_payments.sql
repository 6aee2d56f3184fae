-- The whole card_payments snapshot, repeated rows kept, stamped with the load time.
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at FROM card_payments
