"""Payment models: retail payment summary and the payments fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import normalize_code, parse_local_decimal, parse_timestamp_text
from tillbook.operators import filter_period, map_codes
from tillbook.plans.ledger import salon_crosswalk

PAYMENT_GROUP = ("posted_at", "terminal", "entry_code", "store_code", "acquirer", "payment_type",
                 "instalments", "method", "store_name")


def retail_payments_summary(card_payments: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Payment amounts summed per posting time, terminal, entry, store, acquirer, type, instalments,
    method and store name, for postings dated from the payments start to ``as_of``.

    Values are grouped as stored; NULL is a group value of its own.
    """
    period = filter_period(card_payments, "posted_at", cfg.payments_start, cfg.as_of)
    return period.groupBy(*PAYMENT_GROUP).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))


def payments_fact(retail_summary: DataFrame, service_payments: DataFrame, store_register: DataFrame,
                  cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail payment summary and the salon payment export in one fact, times cut to dates.

    The salon export is text: money in local notation and times are read as in
    the salon tickets, and what cannot be read is NULL; every payment keeps its
    row.  ``store_key`` joins the store dimension: the salon's code is translated
    to the retail one, and NULL if no store has it.  Salon rows have an empty
    store name.
    """
    walk = salon_crosswalk(store_register)
    salon = map_codes(service_payments.withColumn("store_key", F.col("store_code")), walk, "salon_store_code", "retail_store_code", "store_key")
    retail = retail_summary.select(
        F.lit(cfg.retail_tag).alias("source_system"), F.to_date("posted_at").alias("posted_on"), *PAYMENT_GROUP[1:],
        normalize_code("store_code").alias("store_key"), F.col("amount").cast("decimal(38,2)").alias("amount"))
    return retail.unionByName(salon.select(
        F.lit(cfg.services_tag).alias("source_system"), F.to_date(parse_timestamp_text("posted_at")).alias("posted_on"),
        "terminal", "entry_code", "store_code", "acquirer", "payment_type", F.col("instalments").try_cast("int").alias("instalments"),
        "method", F.lit("").alias("store_name"), "store_key", parse_local_decimal("amount").cast("decimal(38,2)").alias("amount")))
