-- Latest receipt time per product over its non-zero positions.
WITH positions AS (
    SELECT upper(trim(product_code)) AS product_code, upper(trim(store_code)) AS store_code,
           coalesce(upper(trim(warehouse_code)), '0') AS warehouse_code,
           qty, last_cost, last_issue_at, last_receipt_at, first_receipt_at
    FROM stock_levels WHERE qty IS NOT NULL AND qty <> 0
)
SELECT product_code, max(last_receipt_at) AS last_receipt_at FROM positions GROUP BY 1
