"""Ticket-header sales shared by the customer, store and report models.

A sale is a ticket header dated on or after the ledger start.  The ledger's
line rows repeat their header's customer, sale code and time and add no
header amount, so models that ask about purchases read the headers only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import month_start, normalize_code
from tillbook.operators import filter_period, filter_trailing

SALE_CODES = ("store_code", "sale_code", "customer_code", "seller_code")


def retail_sales(tickets: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Ticket headers from the ledger start on, codes normalised, with ``net_total``."""
    return filter_period(tickets, "sold_at", cfg.ledger_start).withColumns(
        {c: normalize_code(c) for c in SALE_CODES}
        | {"net_total": (F.col("net_amount") - F.col("return_amount")).cast("decimal(18,2)")})


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales summed per store and month, whose first day stands as the sale time: enough for models by month."""
    return sales.groupBy("store_code", month_start("sold_at").cast("timestamp_ntz").alias("sold_at")).agg(
        F.sum("net_total").alias("net_total"), F.sum("cost").alias("cost"))


def sales_history(tickets: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Ticket header sums per store and exact sale time over the trailing years."""
    recent = filter_trailing(tickets, "sold_at", cfg.as_of, cfg.history_years * 12, inclusive=True)
    money = ("gross_amount", "return_amount", "discount_amount", "net_amount")
    qty = ("gross_qty", "return_qty", "net_qty")
    return recent.groupBy(normalize_code("store_code").alias("store_code"), "sold_at").agg(
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in money],
        *[F.sum(c).cast("bigint").alias(c) for c in qty])
