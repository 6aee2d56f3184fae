"""Dashboard aggregates over ticket headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import (
    iso_weekday,
    month_start,
    normalize_code,
    parse_local_decimal,
    parse_timestamp_text,
    source_key,
    value_band,
)
from tillbook.functions.dates import midnight
from tillbook.operators import filter_period

# Logarithm of the sketch's buckets: with 2^14 the error is below 1%, and small groups are counted nearly exactly.
REACH_LOG_BUCKETS = 14


def sales_value_band_mix(sales: DataFrame) -> DataFrame:
    """Sales count and net value per month and ticket value band (NULL band for negative or NULL)."""
    return sales.groupBy(month_start("sold_at").alias("month"), value_band("net_total").alias("value_band")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("net_total").cast("decimal(38,2)").alias("net_value"))


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Sales count and net value per store, weekday (1 Monday to 7 Sunday) and hour."""
    return sales.groupBy("store_code", iso_weekday("sold_at").alias("weekday"),
                         F.hour("sold_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("net_total").cast("decimal(38,2)").alias("net_value"))


def approx_customer_reach(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per store and month, from a HyperLogLog sketch.

    Each map task builds sketches of bounded size and only those are
    shuffled, so the cost does not grow with the number of customers.
    """
    buyers = sales.filter(F.col("customer_code").isNotNull())
    return buyers.groupBy("store_code", month_start("sold_at").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(normalize_code("customer_code"), REACH_LOG_BUCKETS)).alias("buyers_estimate"))


def store_month_kpis(sales: DataFrame, lines: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Per store and month: tickets, net revenue, items sold and their ratios.

    Tickets and revenue come from ticket headers, items from the sold lines by
    their own store and month, so neither repeats nor loses the other.
    ``avg_ticket`` and ``items_per_ticket`` are doubles, NULL for a month
    without tickets.
    """
    none = F.lit(None)
    headers = sales.select("store_code", month_start("sold_at").alias("month"), F.lit(1).alias("ticket"),
                           F.col("net_total").alias("revenue"), none.cast("decimal(18,2)").alias("qty"))
    sold = lines.filter(F.col("line_at") >= midnight(cfg.ledger_start)).select(
        normalize_code("store_code").alias("store_code"), month_start("line_at").alias("month"), none.cast("int").alias("ticket"),
        none.cast("decimal(18,2)").alias("revenue"), F.col("qty").cast("decimal(18,2)").alias("qty"))
    agg = headers.unionByName(sold).groupBy("store_code", "month").agg(
        F.count("ticket").alias("tickets"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("qty").cast("decimal(38,2)").alias("items_sold"))
    tickets = F.col("tickets").cast("double")
    return agg.select(
        "store_code", "month", "tickets", "revenue", "items_sold",
        F.try_divide(F.col("revenue").cast("double"), tickets).alias("avg_ticket"),
        F.try_divide(F.col("items_sold").cast("double"), tickets).alias("items_per_ticket"))


def payment_type_mix(card_payments: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Per store, month and payment type: amount, number of payments and the amount's share of the store's month.

    Feeds card-fee estimates, which the P&L otherwise takes as a flat rate of
    revenue.  The share is a window over the already aggregated rows, whose
    groups hold one row per payment type.
    """
    period = filter_period(card_payments, "posted_at", cfg.payments_start, cfg.as_of)
    agg = period.groupBy("store_code", month_start("posted_at").alias("month"), "payment_type").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("postings"))
    total = F.sum("amount").over(Window.partitionBy("store_code", "month"))
    return agg.withColumn("share", F.try_divide(F.col("amount").cast("double"), total.cast("double")))


def seller_monthly_sales(sales: DataFrame, service_tickets: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Per seller key and month: tickets and revenue, retail sellers and salon professionals alike.

    A ticket is a distinct sale code of a store, or of a salon under the
    salon's own code; each service of a salon ticket adds its billed amount.
    """
    retail = sales.filter(F.col("seller_code").isNotNull()).select(
        source_key(cfg.retail_tag, "seller_code").alias("seller_key"), month_start("sold_at").alias("month"),
        F.struct("store_code", "sale_code").alias("ticket"), F.col("net_total").alias("revenue"))
    salon = service_tickets.select(
        source_key(cfg.services_tag, "professional_code").alias("seller_key"),
        month_start(parse_timestamp_text("sold_at")).alias("month"), F.struct("store_code", "sale_code").alias("ticket"),
        parse_local_decimal("billed_amount").alias("revenue")).dropna(subset=["seller_key", "month"])
    return retail.unionByName(salon).groupBy("seller_key", "month").agg(
        F.count_distinct("ticket").alias("tickets"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
