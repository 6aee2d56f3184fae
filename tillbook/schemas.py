"""Declared schemas of the input tables.

Reading with a declared schema skips Parquet footer inference on the driver
and fails fast when a snapshot's columns drift.  Money is decimal(18,2),
times are timestamps without time zone, codes are text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "store_register": "retail_code string, services_code string, name string, city string, state string, "
                      "chain string, cluster string, store_supervisor string, salon_supervisor string, "
                      "latitude double, longitude double, area double, opened_at timestamp_ntz, "
                      "closed_at timestamp_ntz",
    "accounts": "code bigint, name string, group_code bigint, group_name string, manager_flag string, "
                "level2_code bigint, level2_name string, level1_code bigint, level1_name string, "
                "budget_pct decimal(9,2)",
    "tickets": "store_code string, sale_code string, series string, customer_code string, seller_code string, "
               "sold_at timestamp_ntz, gross_amount decimal(18,2), discount_amount decimal(18,2), "
               "net_amount decimal(18,2), return_amount decimal(18,2), cost decimal(18,2), "
               "return_cost decimal(18,2), freight decimal(18,2), gross_qty int, return_qty int, net_qty int",
    "ticket_lines": "store_code string, sale_code string, product_code string, line_at timestamp_ntz, "
                    "qty decimal(18,2), amount decimal(18,2), cost decimal(18,2)",
    "ticket_returns": "store_code string, sale_code string, product_code string, line_at timestamp_ntz, "
                      "qty decimal(18,2), amount decimal(18,2), cost decimal(18,2)",
    "card_payments": "terminal string, entry_code string, store_code string, store_name string, acquirer string, "
                     "payment_type string, method string, instalments int, posted_at timestamp_ntz, "
                     "amount decimal(18,2)",
    "service_tickets": "store_code string, sale_code string, series string, customer_code string, "
                       "professional_code string, service_code string, service_name string, sold_at string, "
                       "billed_amount string, qty string, commission string, discount string",
    "shoppers": "code string, name string, sex string, city string, state string, country string, "
                "phone_area string, phone string, mobile_area string, mobile string, email string, "
                "type_code string, signup_store string, signed_up_at timestamp_ntz, born_at timestamp_ntz",
    "products": "code string, name string, category string, subcategory string, collection string, "
                "supplier_code string, brand string, line string, buyer_code string, barcode string, "
                "last_cost decimal(18,2)",
    "stock_levels": "product_code string, store_code string, warehouse_code string, qty decimal(18,2), "
                    "last_cost decimal(18,2), last_issue_at timestamp_ntz, last_receipt_at timestamp_ntz, "
                    "first_receipt_at timestamp_ntz",
    "inventory_counts": "store_group string, product_class string, product_code string, counted_at timestamp_ntz",
    "registers": "kind string, code string, name string, store_code string, city string, state string, status string, "
                 "registered_at timestamp_ntz, category string, subcategory string",
    "service_customers": "code string, name string, sex string, city string, state string, country string, "
                         "phone_area string, phone string, mobile_area string, mobile string, email string, "
                         "signup_store string, signed_up_at timestamp_ntz, born_at timestamp_ntz",
    "service_payments": "terminal string, entry_code string, store_code string, acquirer string, payment_type string, "
                        "method string, instalments string, posted_at string, amount string",
    "payables": "store_code string, invoice_no bigint, account_code bigint, issued_at timestamp_ntz, "
                "due_at timestamp_ntz, settled_at timestamp_ntz, invoice_amount decimal(18,2), "
                "paid_amount decimal(18,2), deleted string, cancelled string",
}


def input_schema(name: str) -> StructType | None:
    """The declared schema of input table ``name``, or None for a table without one."""
    ddl = INPUT_SCHEMAS.get(name)
    return StructType.fromDDL(ddl) if ddl else None
