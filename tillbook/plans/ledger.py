"""The retail and salon sales ledger.

The ledger mixes three grains in one table: a ticket header row carries the
ticket's totals, a sold-line row a line's quantity, amount and cost, and a
returned-line row the same for a return.  Each kind fills its own measures
and sets the others to 0, never NULL, so any measure can be summed over the
whole ledger without double counting.  Salon services fill the header and
item measures at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import (
    midnight,
    month_start,
    normalize_code,
    parse_local_decimal,
    parse_timestamp_text,
    source_key,
    strip_hash,
    value_band,
)
from tillbook.operators import filter_period, join_lines, map_codes

MONEY = DecimalType(18, 2)
HEADER_CODES = ("store_code", "sale_code", "series", "customer_code", "seller_code")
HEADER_MONEY = ("gross_total", "return_total", "net_total")
HEADER_QTY = ("gross_qty", "return_qty", "net_qty")
HEADER_COST = ("cost_total", "return_cost_total", "freight")
ITEM_MEASURES = ("item_qty", "item_amount", "item_cost")
RETURN_MEASURES = ("item_return_qty", "item_return_amount", "item_return_cost")
SALE_OPERATION, SERVICE_OPERATION = "PRODUCT SALE", "PRESTAÇÃO SERVIÇOS"

LEDGER_SCHEMA = StructType(
    [StructField(c, StringType()) for c in HEADER_CODES]
    + [StructField("sold_at", TimestampNTZType())]
    + [StructField(c, MONEY) for c in HEADER_MONEY]
    + [StructField(c, IntegerType()) for c in HEADER_QTY]
    + [StructField(c, MONEY) for c in HEADER_COST]
    + [StructField("product_code", StringType())]
    + [StructField(c, MONEY) for c in ITEM_MEASURES + RETURN_MEASURES]
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)

SALES_FACT_COLUMNS = (
    ("origin",) + LEDGER_COLUMNS
    + ("hour", "item_net_qty", "item_net_amount", "item_net_cost", "sale_uid", "value_band", "month",
       "customer_key", "seller_key", "store_key", "product_key", "source_system", "operation",
       "discount_total", "row_kind")
)


def _zero(c: str) -> Column:
    dtype = IntegerType() if c in HEADER_QTY else MONEY
    return F.lit(0).cast(dtype).alias(c)


def _money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def sale_headers(tickets: DataFrame, start: dt.date | None = DEFAULT.live_start,
                 end: dt.date | None = None) -> DataFrame:
    """Header rows of the ledger from ticket headers dated in ``[start, end]`` (whole days).

    ``gross_total`` is the source's net amount and ``net_total`` that minus
    returns; quantities, costs and freight are copied.  Repeated rows stay.
    """
    t = filter_period(tickets, "sold_at", start, end)
    return t.select(
        *[normalize_code(c).alias(c) for c in HEADER_CODES],
        "sold_at",
        _money("net_amount").alias("gross_total"),
        _money("return_amount").alias("return_total"),
        _money(F.col("net_amount") - F.col("return_amount")).alias("net_total"),
        *[F.col(c).cast("int").alias(c) for c in HEADER_QTY],
        _money("cost").alias("cost_total"),
        _money("return_cost").alias("return_cost_total"),
        _money("freight").alias("freight"),
        F.lit(None).cast("string").alias("product_code"),
        *[_zero(c) for c in ITEM_MEASURES + RETURN_MEASURES],
    )


def _line_rows(tickets: DataFrame, lines: DataFrame, kind: str, start: dt.date | None,
               end: dt.date | None, match: str) -> DataFrame:
    measures = ITEM_MEASURES if kind == "item" else RETURN_MEASURES
    others = RETURN_MEASURES if kind == "item" else ITEM_MEASURES
    ln = filter_period(lines, "line_at", start, end)
    # Matching on the calendar date (or the exact time) means a header can
    # only pair with a line of the same period, so the same bounds prune the
    # header scan as well.
    hd = filter_period(tickets, "sold_at", start, end)
    joined = join_lines(hd, ln, match=match)
    return joined.select(
        *[normalize_code(F.col(f"h.{c}")).alias(c) for c in HEADER_CODES],
        F.col("h.sold_at").alias("sold_at"),
        *[_zero(c) for c in HEADER_MONEY + HEADER_QTY + HEADER_COST],
        normalize_code(F.col("l.product_code")).alias("product_code"),
        *[_zero(c) for c in ITEM_MEASURES if c in others],
        *[_money(F.col(f"l.{src}")).alias(dst) for src, dst in zip(("qty", "amount", "cost"), measures)],
        *[_zero(c) for c in RETURN_MEASURES if c in others],
    ).select(*LEDGER_COLUMNS)


def sold_items(tickets: DataFrame, ticket_lines: DataFrame, start: dt.date | None = DEFAULT.live_start,
               end: dt.date | None = DEFAULT.as_of, match: str = "day") -> DataFrame:
    """Sold-line rows: each line dated in ``[start, end]`` paired with every matching header.

    Lines match headers of equal stored store and sale code and the same
    calendar date (``match='day'``) or the same time (``'instant'``).
    Unmatched lines are dropped; repeated rows multiply.
    """
    return _line_rows(tickets, ticket_lines, "item", start, end, match)


def returned_items(tickets: DataFrame, ticket_returns: DataFrame, start: dt.date | None = DEFAULT.live_start,
                   end: dt.date | None = None, match: str = "day") -> DataFrame:
    """Returned-line rows, matched like sold lines; signs stay as the source recorded them."""
    return _line_rows(tickets, ticket_returns, "return", start, end, match)


def sales_archive(tickets: DataFrame, ticket_lines: DataFrame, ticket_returns: DataFrame,
                  start: dt.date = DEFAULT.ledger_start,
                  end: dt.date = DEFAULT.live_start - dt.timedelta(days=1)) -> DataFrame:
    """The 2019-2020 ledger: header, sold-line and returned-line rows, lines matched on the exact time.

    The period is whole days, each row's own time deciding.
    """
    headers = sale_headers(tickets, start, end).withColumn("row_kind", F.lit("header"))
    return headers.unionByName(stacked_line_rows(tickets, ticket_lines, ticket_returns, start, end, end, None))


def archive_slices() -> dict[str, Column]:
    """The archive's slices: headers by year, sold lines by year and half-year, returns by year; and all rows as ``total``."""
    year, half = F.year("sold_at"), F.when(F.month("sold_at") <= 6, 1).otherwise(2)

    def rows(kind: str, *conditions: Column) -> Column:
        return reduce(lambda a, b: a & b, conditions, F.col("row_kind") == kind)

    return {
        "headers_2019": rows("header", year == 2019), "headers_2020": rows("header", year == 2020),
        "items_2019": rows("item", year == 2019),
        "items_2020_h1": rows("item", year == 2020, half == 1), "items_2020_h2": rows("item", year == 2020, half == 2),
        "returns_2019": rows("return", year == 2019), "returns_2020": rows("return", year == 2020),
        "total": F.lit(True),
    }


def _sale_uid() -> Column:
    return F.concat("sale_code", F.lit("-"), "store_code", F.lit("-"), F.col("sold_at").cast("string"))


def _derive(rows: DataFrame, cfg: RetailConfig) -> DataFrame:
    return rows.select(
        F.lit(cfg.retail_tag).alias("origin"),
        *LEDGER_COLUMNS,
        F.hour("sold_at").alias("hour"),
        (F.col("item_qty") - F.col("item_return_qty")).cast(MONEY).alias("item_net_qty"),
        (F.col("item_amount") - F.col("item_return_amount")).cast(MONEY).alias("item_net_amount"),
        (F.col("item_cost") - F.col("item_return_cost")).cast(MONEY).alias("item_net_cost"),
        _sale_uid().alias("sale_uid"),
        value_band("net_total").alias("value_band"),
        month_start("sold_at").alias("month"),
        source_key(cfg.retail_tag, "customer_code").alias("customer_key"),
        source_key(cfg.retail_tag, "seller_code").alias("seller_key"),
        F.col("store_code").alias("store_key"),
        source_key(cfg.retail_tag, "product_code").alias("product_key"),
        F.lit(cfg.retail_tag).alias("source_system"),
        F.lit(SALE_OPERATION).alias("operation"),
        F.lit(0).cast(MONEY).alias("discount_total"),
        "row_kind",
    )


def stacked_line_rows(tickets: DataFrame, ticket_lines: DataFrame, ticket_returns: DataFrame,
                      start: dt.date, sold_end: dt.date | None, return_end: dt.date | None,
                      day_match_from: dt.date | None) -> DataFrame:
    """Sold-line and returned-line rows from one join of both line tables with the headers.

    Sold lines dated in ``[start, sold_end]`` and returns in ``[start,
    return_end]`` are stacked and matched to headers once, on raw store and
    sale code and the calendar date.  Lines dated before ``day_match_from``
    (all lines when it is None) must also match the header's time exactly;
    an exact match is a same-day match, so one equi-join serves both rules,
    and headers and lines are each scanned and shuffled once.
    """
    kind = "__kind"
    sold = filter_period(ticket_lines, "line_at", start, sold_end).withColumn(kind, F.lit("item"))
    ret = filter_period(ticket_returns, "line_at", start, return_end).withColumn(kind, F.lit("return"))
    lines = sold.unionByName(ret)
    last = max((d for d in (sold_end, return_end) if d is not None), default=None)
    if sold_end is None or return_end is None:
        last = None
    hd = filter_period(tickets, "sold_at", start, last)
    exact = F.col("h.sold_at") == F.col("l.line_at")
    rule = exact if day_match_from is None else (F.col("l.line_at") >= midnight(day_match_from)) | exact
    joined = join_lines(hd, lines, match="day").filter(rule)
    is_item = F.col(f"l.{kind}") == "item"
    src = dict(zip(ITEM_MEASURES, ("qty", "amount", "cost"))) | dict(zip(RETURN_MEASURES, ("qty", "amount", "cost")))
    zero = F.lit(0).cast(MONEY)
    measures = [
        F.when(is_item if c in ITEM_MEASURES else ~is_item, _money(F.col(f"l.{src[c]}"))).otherwise(zero).alias(c)
        for c in ITEM_MEASURES + RETURN_MEASURES
    ]
    return joined.select(
        *[normalize_code(F.col(f"h.{c}")).alias(c) for c in HEADER_CODES],
        F.col("h.sold_at").alias("sold_at"),
        *[_zero(c) for c in HEADER_MONEY + HEADER_QTY + HEADER_COST],
        normalize_code(F.col("l.product_code")).alias("product_code"),
        *measures,
        F.col(f"l.{kind}").alias("row_kind"),
    )


def ledger_line_rows(tickets: DataFrame, ticket_lines: DataFrame, ticket_returns: DataFrame,
                     cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Line rows of the whole ledger: archive lines on the exact time, live lines on the day.

    Sold lines stop at ``as_of``; returns have no upper bound.
    """
    return stacked_line_rows(tickets, ticket_lines, ticket_returns, cfg.ledger_start, cfg.as_of, None,
                             cfg.live_start)


def retail_ledger(tickets: DataFrame, ticket_lines: DataFrame, ticket_returns: DataFrame,
                        cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The whole retail ledger from the three raw ticket tables.

    Header rows are every ticket from the ledger start on (live and archive
    alike); line rows come from ``ledger_line_rows``.
    """
    headers = sale_headers(tickets, cfg.ledger_start).withColumn("row_kind", F.lit("header"))
    return _derive(headers.unionByName(ledger_line_rows(tickets, ticket_lines, ticket_returns, cfg)), cfg)


def salon_crosswalk(store_register: DataFrame) -> DataFrame:
    """Salon store code to retail store code, both without their leading ``#``.

    A salon code listed on two register rows maps to the smaller retail code.
    """
    return (store_register.filter(F.col("services_code").isNotNull())
            .groupBy(strip_hash("services_code").alias("salon_store_code"))
            .agg(F.min(strip_hash("retail_code")).alias("retail_store_code")))


def salon_store_crosswalk(service_tickets: DataFrame, store_register: DataFrame) -> DataFrame:
    """Each salon store code seen in the export with its retail store code (NULL when unmapped)."""
    seen = service_tickets.select(F.col("store_code").alias("salon_store_code")).distinct()
    return map_codes(seen.withColumn("retail_store_code", F.col("salon_store_code")),
                     salon_crosswalk(store_register), "salon_store_code", "retail_store_code",
                     "retail_store_code")


def service_ledger(service_tickets: DataFrame, store_register: DataFrame,
                   cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Salon export rows as ledger rows.

    The billed amount fills gross, net and item amounts; commission fills the
    costs; quantity fills the quantities.  The professional is the seller and
    the service the product.  The store is translated to the retail code.
    """
    s = map_codes(service_tickets.withColumnRenamed("store_code", "salon_store_code")
                  .withColumn("store_code", F.col("salon_store_code")),
                  salon_crosswalk(store_register), "salon_store_code", "retail_store_code",
                  "store_code")
    sold_at = parse_timestamp_text("sold_at")
    billed = parse_local_decimal("billed_amount")
    commission = parse_local_decimal("commission")
    qty = F.col("qty").try_cast(MONEY)
    return s.select(
        "store_code", "sale_code", "series", "customer_code",
        F.col("professional_code").alias("seller_code"),
        F.col("service_code").alias("product_code"),
        sold_at.alias("sold_at"),
        F.hour(sold_at).alias("hour"),
        month_start(sold_at).alias("month"),
        billed.alias("gross_total"),
        billed.alias("net_total"),
        commission.alias("cost_total"),
        qty.cast("int").alias("gross_qty"),
        qty.cast("int").alias("net_qty"),
        qty.alias("item_qty"),
        billed.alias("item_amount"),
        commission.alias("item_cost"),
        parse_local_decimal("discount").alias("discount_total"),
        value_band(billed).alias("value_band"),
        F.concat("sale_code", F.lit("-"), "salon_store_code", F.lit("-"), "sold_at").alias("sale_uid"),
        source_key(cfg.services_tag, "customer_code").alias("customer_key"),
        source_key(cfg.services_tag, "professional_code").alias("seller_key"),
        source_key(cfg.services_tag, "service_code").alias("product_key"),
    )


def essential_columns(fact: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The sales fact without the columns that follow from others, so that it shuffles small; :func:`all_columns` adds them again.

    Only a salon sale's ``sale_uid`` stays, as it names the salon's own store code.
    """
    kept = F.when(F.col("source_system") == cfg.services_tag, F.col("sale_uid"))
    return fact.withColumn("sale_uid", kept).drop("origin", *(c for c in _following(cfg) if c not in ("sale_uid", "product_key")))


def all_columns(rows: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The sales fact's columns but ``origin`` in their usual order, from those of :func:`essential_columns`; then all others of ``rows``."""
    following = _following(cfg)
    return rows.select(*[following[c].alias(c) if c in following else F.col(c) for c in SALES_FACT_COLUMNS if c != "origin"],
                       *[c for c in rows.columns if c not in SALES_FACT_COLUMNS])


def _following(cfg: RetailConfig) -> dict[str, Column]:
    """Columns of the sales fact that follow from others."""
    def key(code: str) -> Column:
        return F.concat("source_system", F.lit("||"), code)

    return {
        "hour": F.hour("sold_at"), "month": month_start("sold_at"), "value_band": value_band("net_total"),
        "sale_uid": F.when(F.col("source_system") == cfg.services_tag, F.col("sale_uid")).otherwise(_sale_uid()),
        **{f"item_net_{c}": (F.col(f"item_{c}") - F.col(f"item_return_{c}")).cast(MONEY) for c in ("qty", "amount", "cost")},
        "customer_key": key("customer_code"), "seller_key": key("seller_code"), "product_key": key("product_code"),
        "store_key": F.col("store_code"),
        "operation": F.when(F.col("source_system") == cfg.services_tag, SERVICE_OPERATION).otherwise(SALE_OPERATION),
    }


def sales_fact(retail: DataFrame, services: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail ledger and salon ledger in one conformed schema, tagged by ``origin``.

    Salon rows have no returns or freight, so those measures are 0; their
    net item measures equal the item measures; the store key is the
    translated retail code, so it joins the store dimension.
    """
    zero_money = F.lit(0).cast(MONEY)
    svc = services.select(
        F.lit(cfg.services_tag).alias("origin"),
        "store_code", "sale_code", "series", "customer_code", "seller_code", "sold_at",
        "gross_total", zero_money.alias("return_total"), "net_total",
        "gross_qty", F.lit(0).alias("return_qty"), "net_qty",
        "cost_total", zero_money.alias("return_cost_total"), zero_money.alias("freight"),
        "product_code", "item_qty", "item_amount", "item_cost",
        *[zero_money.alias(c) for c in RETURN_MEASURES],
        "hour",
        F.col("item_qty").alias("item_net_qty"), F.col("item_amount").alias("item_net_amount"),
        F.col("item_cost").alias("item_net_cost"),
        "sale_uid", "value_band", "month", "customer_key", "seller_key",
        F.col("store_code").alias("store_key"), "product_key",
        F.lit(cfg.services_tag).alias("source_system"), F.lit(SERVICE_OPERATION).alias("operation"),
        "discount_total", F.lit("service").alias("row_kind"),
    )
    return retail.select(*SALES_FACT_COLUMNS).unionByName(
        svc.select(*[F.col(c).cast(retail.schema[c].dataType).alias(c) for c in SALES_FACT_COLUMNS]))
