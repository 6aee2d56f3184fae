"""Runnable jobs: each builds one model from the tables of a data folder.

Every function takes a session and a folder holding one ``<table>.parquet``
per input table, and returns the model as a lazy DataFrame.  Writing it is
up to the caller (``df.write...``), so a job composes with any sink.
"""

from __future__ import annotations

import datetime as dt
import functools
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.plans import (
    affinity,
    calendar,
    checks,
    customers,
    finance,
    ledger,
    loads,
    payments,
    planning,
    products,
    publish,
    reports,
    reviews,
    stock,
    stores,
    views,
)
from tillbook.session import run_folder
from tillbook.schemas import input_schema
from tillbook.sources import merge_actions, write_stage
from tillbook.sources.sinks import dedupe_snapshot, write_counted
from tillbook.streaming import run_monthly_revenue
from tillbook.functions import normalize_code, parse_timestamp_text, source_key
from tillbook.operators import hot_keys
from tillbook.plans.sales import retail_sales, sales_history
from tillbook.sources import read_tables
from tillbook.sources.tables import table_path


# Tables already scanned by the running job, so that a job whose models share
# an input (most read tickets several times) defines each scan once.
_SCANS: ContextVar[dict | None] = ContextVar("tillbook_scans", default=None)


def job(fn):
    """Run a job with its own table cache; nested jobs share the caller's."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT, **options) -> DataFrame:
        if _SCANS.get() is not None:
            return fn(spark, data_dir, cfg, **options)
        token = _SCANS.set({})
        try:
            return fn(spark, data_dir, cfg, **options)
        finally:
            _SCANS.reset(token)
    return run


def _t(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    cache = _SCANS.get()
    if cache is None:
        return read_tables(spark, data_dir, *names)
    missing = [n for n in names if (data_dir, n) not in cache]
    for name, df in read_tables(spark, data_dir, *missing).items():
        cache[(data_dir, name)] = df
    return {n: cache[(data_dir, n)] for n in names}


def _sales(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    return retail_sales(_t(spark, data_dir, "tickets")["tickets"], cfg)


# Sales ledger -----------------------------------------------------------------

@job
def sale_headers(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Header rows of the live ledger."""
    return ledger.sale_headers(_t(spark, data_dir, "tickets")["tickets"], cfg.live_start)


@job
def sold_item_rows(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sold-line rows of the live ledger."""
    t = _t(spark, data_dir, "tickets", "ticket_lines")
    return ledger.sold_items(t["tickets"], t["ticket_lines"], cfg.live_start, cfg.as_of)


@job
def returned_item_rows(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Returned-line rows of the live ledger."""
    t = _t(spark, data_dir, "tickets", "ticket_returns")
    return ledger.returned_items(t["tickets"], t["ticket_returns"], cfg.live_start)


def _archive(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "tickets", "ticket_lines", "ticket_returns")
    return ledger.sales_archive(t["tickets"], t["ticket_lines"], t["ticket_returns"], cfg.ledger_start,
                                cfg.live_start - dt.timedelta(days=1))


@job
def sales_archive(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The 2019-2020 ledger archive."""
    return _archive(spark, data_dir, cfg)


@job
def archive_slice_counts(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Write the archive to the run's folder and return the row counts of its slices, taken while writing."""
    counts = write_counted(_archive(spark, data_dir, cfg), f"{run_folder(spark, 'archive')}/sales_archive", ledger.archive_slices())
    return spark.createDataFrame(list(counts.items()), "slice string, row_count bigint")


def _retail_ledger(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "tickets", "ticket_lines", "ticket_returns")
    return ledger.retail_ledger(t["tickets"], t["ticket_lines"], t["ticket_returns"], cfg)


@job
def retail_ledger(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The full retail ledger."""
    return _retail_ledger(spark, data_dir, cfg)


def _service_ledger(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "service_tickets", "store_register")
    return ledger.service_ledger(t["service_tickets"], t["store_register"], cfg)


@job
def service_ledger(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Salon export rows as ledger rows."""
    return _service_ledger(spark, data_dir, cfg)


def _sales_fact(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    return ledger.sales_fact(_retail_ledger(spark, data_dir, cfg), _service_ledger(spark, data_dir, cfg), cfg)


@job
def sales_fact(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail and salon ledgers in one fact."""
    return _sales_fact(spark, data_dir, cfg)


@job
def salon_store_crosswalk(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Salon store codes translated to retail store codes."""
    t = _t(spark, data_dir, "service_tickets", "store_register")
    return ledger.salon_store_crosswalk(t["service_tickets"], t["store_register"])


@job
def sales_history_5y(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Ticket header sums per store and exact sale time over the trailing five years."""
    return sales_history(_t(spark, data_dir, "tickets")["tickets"], cfg)


# Payments ---------------------------------------------------------------------

@job
def retail_payments_summary(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail payment sums per posting and payment attributes."""
    return payments.retail_payments_summary(_t(spark, data_dir, "card_payments")["card_payments"], cfg)


@job
def payments_fact(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail and salon payments in one fact."""
    t = _t(spark, data_dir, "service_payments", "store_register")
    return payments.payments_fact(retail_payments_summary(spark, data_dir, cfg), t["service_payments"], t["store_register"], cfg)


# Customers --------------------------------------------------------------------

@job
def customer_last_purchase(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Latest purchase time per customer and store name."""
    reg = _t(spark, data_dir, "store_register")["store_register"]
    return customers.customer_last_purchase(_sales(spark, data_dir, cfg), reg)


@job
def customer_last_seller(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Seller and time of each customer's latest sale."""
    return customers.customer_last_seller(_sales(spark, data_dir, cfg))


@job
def customer_frequency(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Distinct sale codes per customer over the trailing twelve months."""
    return customers.customer_frequency(_sales(spark, data_dir, cfg), cfg)


@job
def customer_avg_ticket(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Average ticket per customer over the trailing twelve months."""
    return customers.customer_avg_ticket(_sales(spark, data_dir, cfg), cfg)


@job
def customer_profile(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """One profile row per registered customer."""
    t = _t(spark, data_dir, "shoppers", "store_register")
    return customers.customer_profile(t["shoppers"], _sales(spark, data_dir, cfg), t["store_register"], cfg)


@job
def customer_rfm_scores(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Recency, frequency and ticket scores per registered customer."""
    return customers.customer_rfm_scores(_t(spark, data_dir, "shoppers")["shoppers"],
                                         _sales(spark, data_dir, cfg), cfg)


@job
def customer_contact_flags(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Contact-completeness flags per registered customer."""
    return customers.customer_contact_flags(_t(spark, data_dir, "shoppers")["shoppers"], cfg)


def _customer_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "shoppers", "store_register", "service_customers")
    return customers.customer_dim(t["shoppers"], _sales(spark, data_dir, cfg), t["store_register"], t["service_customers"], cfg)


@job
def customer_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The customer dimension."""
    return _customer_dim(spark, data_dir, cfg)


@job
def approx_customer_reach(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Estimated distinct buyers per store and month."""
    return reports.approx_customer_reach(_sales(spark, data_dir, cfg))


@job
def sales_value_band_mix(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales and net value per month and ticket value band."""
    return reports.sales_value_band_mix(_sales(spark, data_dir, cfg))


@job
def hourly_sales_profile(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales and net value per store, weekday and hour."""
    return reports.hourly_sales_profile(_sales(spark, data_dir, cfg))


# Products and stock -----------------------------------------------------------

@job
def clean_products(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The cleaned product master."""
    return products.clean_products(_t(spark, data_dir, "products")["products"])


def _registers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "registers")["registers"]


def _sale_span(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    return products.product_sale_span(_retail_ledger(spark, data_dir, cfg))


@job
def product_sale_span(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """First and last ledger sale time per product."""
    return _sale_span(spark, data_dir, cfg)


@job
def product_class(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Class at each product's latest inventory count."""
    return products.product_class(_t(spark, data_dir, "inventory_counts")["inventory_counts"])


@job
def product_profile(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Cleaned products with first sale and label."""
    return products.product_profile(_t(spark, data_dir, "products")["products"], _sale_span(spark, data_dir, cfg), cfg)


def _product_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "products", "inventory_counts")
    return products.product_dim(t["products"], _sale_span(spark, data_dir, cfg), products.product_class(t["inventory_counts"]),
                                _registers(spark, data_dir), cfg)


@job
def product_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The product dimension."""
    return _product_dim(spark, data_dir, cfg)


def _positions(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    return stock.stock_positions(_t(spark, data_dir, "stock_levels")["stock_levels"], cfg)


@job
def stock_positions(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Current non-zero stock positions."""
    return _positions(spark, data_dir, cfg)


@job
def product_last_receipt(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Latest receipt time per product."""
    return stock.product_last_receipt(_positions(spark, data_dir, cfg))


@job
def stock_fact(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The stock fact."""
    return stock.stock_fact(_positions(spark, data_dir, cfg), cfg)


@job
def warehouse_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The warehouse dimension."""
    return stock.warehouse_dim(_positions(spark, data_dir, cfg), _registers(spark, data_dir), cfg)


@job
def stock_by_product(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Stock positions with product attributes and warehouse name."""
    positions = _positions(spark, data_dir, cfg)
    clean = products.clean_products(_t(spark, data_dir, "products")["products"])
    return views.stock_by_product(positions, clean, stock.warehouse_dim(positions, _registers(spark, data_dir), cfg))


# Stores and other dimensions -------------------------------------------------

@job
def clean_stores(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The cleaned store list."""
    return stores.clean_stores(_t(spark, data_dir, "store_register")["store_register"])


@job
def store_last_sale(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Latest sale time per store."""
    return stores.store_last_sale(_sales(spark, data_dir, cfg))


@job
def store_directory(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The store directory."""
    return stores.store_directory(_t(spark, data_dir, "store_register")["store_register"], cfg)


def _store_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    return stores.store_dim(_t(spark, data_dir, "store_register")["store_register"], cfg)


@job
def store_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The store dimension."""
    return _store_dim(spark, data_dir, cfg)


def _seller_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    svc = _t(spark, data_dir, "service_tickets")["service_tickets"]
    return stores.seller_dim(_sales(spark, data_dir, cfg), svc, _registers(spark, data_dir), cfg)


@job
def seller_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The seller dimension."""
    return _seller_dim(spark, data_dir, cfg)


def _supplier_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    return stores.supplier_dim(_t(spark, data_dir, "products")["products"], _registers(spark, data_dir), cfg)


@job
def supplier_dim(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The supplier dimension."""
    return _supplier_dim(spark, data_dir, cfg)


def _sales_calendar(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    svc = _t(spark, data_dir, "service_tickets")["service_tickets"]
    return calendar.sales_calendar(
        [_sales(spark, data_dir, cfg).select("sold_at"), svc.select(parse_timestamp_text("sold_at"))], cfg)


@job
def sales_calendar(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Calendar of sale dates with weekday, prior-year date and year-to-date flags."""
    return _sales_calendar(spark, data_dir, cfg)


# Finance ----------------------------------------------------------------------

def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "accounts")["accounts"]


@job
def actual_expenses(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Every payable with settlement month and account attributes."""
    return finance.actual_expenses(_t(spark, data_dir, "payables")["payables"], _accounts(spark, data_dir))


def _revenue(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "service_tickets", "store_register")
    return finance.actual_revenue(_sales(spark, data_dir, cfg), t["service_tickets"], t["store_register"], cfg)


@job
def actual_revenue(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Monthly revenue and COGS per store and source."""
    return _revenue(spark, data_dir, cfg)


def _budget(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    t = _t(spark, data_dir, "service_tickets", "store_register")
    base = finance.budget_base(_sales(spark, data_dir, cfg), t["service_tickets"], t["store_register"])
    return finance.expense_budget(base, finance.budget_rates(_accounts(spark, data_dir)))


@job
def expense_budget(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Budget per expense group, store and month."""
    return _budget(spark, data_dir, cfg)


@job
def finance_calendar(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Months of the expense budget."""
    return calendar.finance_calendar(_budget(spark, data_dir, cfg))


@job
def expense_targets(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Next month's spending target per store and manager-owned account."""
    return finance.expense_targets(_t(spark, data_dir, "payables")["payables"], _accounts(spark, data_dir), cfg)


@job
def dc_cost_allocation(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The DC's monthly spending shared among stores by revenue."""
    return finance.dc_cost_allocation(_revenue(spark, data_dir, cfg),
                                      actual_expenses(spark, data_dir, cfg), cfg).drop("month_revenue")


def _staged_revenue(spark: SparkSession, data_dir: str, cfg: RetailConfig) -> DataFrame:
    """Monthly revenue, written down: several parts of the P&L read it, and the facts are aggregated once."""
    return write_stage(_revenue(spark, data_dir, cfg), f"{run_folder(spark, 'stage')}/actual_revenue")


def _pnl(spark: SparkSession, data_dir: str, cfg: RetailConfig, revenue: DataFrame) -> DataFrame:
    expenses = actual_expenses(spark, data_dir, cfg)
    allocation = finance.dc_cost_allocation(revenue, expenses, cfg)
    return finance.pnl_ledger(expenses, revenue, allocation, cfg)


@job
def pnl_ledger(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """The signed profit-and-loss ledger."""
    return _pnl(spark, data_dir, cfg, _staged_revenue(spark, data_dir, cfg))


@job
def pnl_by_hierarchy(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """P&L entries with group, P&L levels and finance month."""
    revenue, accounts = _staged_revenue(spark, data_dir, cfg), _accounts(spark, data_dir)
    # The budget has a row for each month with revenue, so its months follow from the same table.
    budget = finance.expense_budget(revenue.select("month", "store_code", F.col("revenue").alias("base")),
                                    finance.budget_rates(accounts))
    return finance.pnl_by_hierarchy(_pnl(spark, data_dir, cfg, revenue), accounts, calendar.finance_calendar(budget))


# Reporting views --------------------------------------------------------------

def _hot(spark: SparkSession, data_dir: str, cfg: RetailConfig, *keys: str) -> dict[str, list[int]]:
    """Hot keys of the sales fact, measured on the raw ticket tables."""
    t = _t(spark, data_dir, "tickets", "ticket_lines")
    product = source_key(cfg.retail_tag, normalize_code("product_code"))
    measured = {
        "customer_key": lambda: hot_keys(t["tickets"], source_key(cfg.retail_tag, normalize_code("customer_code"))),
        "seller_key": lambda: hot_keys(t["tickets"], source_key(cfg.retail_tag, normalize_code("seller_code"))),
        "product_key": lambda: hot_keys(t["ticket_lines"], product),
    }
    return {key: measured[key]() for key in keys}


@job
def sales_by_customer(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales rows with customer and store attributes."""
    customers_ = _customer_dim(spark, data_dir, cfg)
    return views.sales_by_customer(_sales_fact(spark, data_dir, cfg), customers_, _store_dim(spark, data_dir, cfg),
                                   _hot(spark, data_dir, cfg, "customer_key"))


@job
def sales_by_product(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales rows with product and store attributes."""
    products_ = _product_dim(spark, data_dir, cfg)
    return views.sales_by_product(_sales_fact(spark, data_dir, cfg), products_, _store_dim(spark, data_dir, cfg),
                                  _hot(spark, data_dir, cfg, "product_key"))


@job
def sales_by_seller(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales rows with seller and store attributes."""
    sellers = _seller_dim(spark, data_dir, cfg)
    return views.sales_by_seller(_sales_fact(spark, data_dir, cfg), sellers, _store_dim(spark, data_dir, cfg),
                                 _hot(spark, data_dir, cfg, "seller_key"))


@job
def sales_by_date_supplier(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales rows with calendar, store, product and supplier attributes."""
    return views.sales_by_date_supplier(
        _sales_fact(spark, data_dir, cfg), _store_dim(spark, data_dir, cfg), _product_dim(spark, data_dir, cfg),
        _supplier_dim(spark, data_dir, cfg), _hot(spark, data_dir, cfg, "product_key"))


@job
def sales_with_stock(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Sales rows with calendar, store, product, supplier, stock per warehouse and warehouse."""
    positions = _positions(spark, data_dir, cfg)
    return views.sales_with_stock(
        _sales_fact(spark, data_dir, cfg), _store_dim(spark, data_dir, cfg), _product_dim(spark, data_dir, cfg),
        _supplier_dim(spark, data_dir, cfg), stock.current_stock(positions, cfg),
        stock.warehouse_dim(positions, _registers(spark, data_dir), cfg),
        _hot(spark, data_dir, cfg, "product_key"))


# Raw-layer loads ----------------------------------------------------------------

# A load replaces or merges the raw table at ``target``; without one it makes a new table in the run's folder.

def _load_full(spark: SparkSession, data_dir: str, name: str, cfg: RetailConfig, target: str | None) -> DataFrame:
    snapshot = spark.read.parquet(table_path(data_dir, name))
    return loads.load_full(snapshot, target or f"{run_folder(spark, 'raw')}/{name}", cfg.load_time)


@job
def load_tickets(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Load the ticket header snapshot into the raw layer."""
    return _load_full(spark, data_dir, "tickets", cfg, target)


@job
def load_ticket_lines(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Load the sold-line snapshot into the raw layer."""
    return _load_full(spark, data_dir, "ticket_lines", cfg, target)


@job
def load_ticket_returns(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Load the returned-line snapshot into the raw layer."""
    return _load_full(spark, data_dir, "ticket_returns", cfg, target)


@job
def load_card_payments(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Load the payment snapshot into the raw layer."""
    return _load_full(spark, data_dir, "card_payments", cfg, target)


@job
def load_payables(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Load the supplier invoice snapshot into the raw layer."""
    return _load_full(spark, data_dir, "payables", cfg, target)


def _load_keyed(spark: SparkSession, data_dir: str, name: str, cfg: RetailConfig, target: str | None) -> DataFrame:
    keys, order = loads.KEYED_SNAPSHOTS[name]
    snapshot = spark.read.parquet(table_path(data_dir, name))
    return loads.load_keyed(snapshot, target or f"{run_folder(spark, 'raw')}/{name}", keys, order, cfg.load_time)


@job
def load_shoppers(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Merge the customer register snapshot, keyed by code, into the raw layer."""
    return _load_keyed(spark, data_dir, "shoppers", cfg, target)


@job
def load_products(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Merge the product master snapshot, keyed by code, into the raw layer."""
    return _load_keyed(spark, data_dir, "products", cfg, target)


@job
def load_stock_levels(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Merge the stock snapshot, keyed by store, product and warehouse, into the raw layer."""
    return _load_keyed(spark, data_dir, "stock_levels", cfg, target)


@job
def load_inventory_counts(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                 target: str | None = None) -> DataFrame:
    """Merge the inventory classification snapshot, keyed by all four columns, into the raw layer."""
    return _load_keyed(spark, data_dir, "inventory_counts", cfg, target)


@job
def snapshot_merge_actions(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Per shopper code, whether loading the snapshot inserts, updates, deletes or keeps it."""
    t = _t(spark, data_dir, "previous_shoppers", "shoppers")
    keys, order = loads.KEYED_SNAPSHOTS["shoppers"]
    return merge_actions(t["previous_shoppers"], dedupe_snapshot(t["shoppers"], keys, order), keys).select(*keys, "action")


@job
def export_csv_snapshot(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Write the store register as a dated export and read it back through the spreadsheet loader."""
    register = _t(spark, data_dir, "store_register")["store_register"]
    return loads.export_snapshot(register, run_folder(spark, "exports"), "store_register", cfg.as_of)


@job
def publish_inventory_copy(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Publish an unchanged copy of the inventory classification snapshot."""
    counts = _t(spark, data_dir, "inventory_counts")["inventory_counts"]
    return loads.publish_copy(counts, f"{run_folder(spark, 'refined')}/inventory_counts")


@job
def streaming_monthly_revenue(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT,
                              work: str | None = None) -> DataFrame:
    """Stream the ticket headers of the folder into the monthly revenue result table.

    ``work`` holds the progress and the result; called again with the same
    one, the job goes on where it stopped.  Without it the job starts anew.
    """
    work = work or run_folder(spark, "stream")
    # The braces make the path a pattern, which reads the table as one file or as a folder of files.
    return run_monthly_revenue(spark, f"{data_dir.rstrip('/')}/{{tickets.parquet}}", input_schema("tickets"),
                               f"{work}/checkpoint", f"{work}/result", cfg=cfg)


# Added reports --------------------------------------------------------------------

@job
def store_month_kpis(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Tickets, revenue, items sold, average ticket and items per ticket per store and month."""
    return reports.store_month_kpis(_sales(spark, data_dir, cfg), _t(spark, data_dir, "ticket_lines")["ticket_lines"], cfg)


@job
def payment_type_mix(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Payment amount and share per store, month and payment type."""
    return reports.payment_type_mix(_t(spark, data_dir, "card_payments")["card_payments"], cfg)


@job
def seller_monthly_sales(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Tickets and revenue per seller (retail or salon) and month."""
    return reports.seller_monthly_sales(_sales(spark, data_dir, cfg), _t(spark, data_dir, "service_tickets")["service_tickets"], cfg)


# Reviews --------------------------------------------------------------------------

@job
def unreconciled_payments(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail sales whose payments don't add up to the ticket."""
    t = _t(spark, data_dir, "tickets", "card_payments")
    return reviews.unreconciled_payments(t["tickets"], t["card_payments"])


@job
def expense_budget_variance(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Spending against budget per month, store and expense group."""
    return reviews.expense_budget_variance(_t(spark, data_dir, "payables")["payables"], _accounts(spark, data_dir),
                                           _budget(spark, data_dir, cfg))


@job
def stock_cover(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Days that each store's stock of a product lasts."""
    t = _t(spark, data_dir, "stock_levels", "ticket_lines")
    return reviews.stock_cover(t["stock_levels"], t["ticket_lines"], cfg)


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """How many customers of each first-purchase month buy again later."""
    return reviews.customer_cohort_retention(_t(spark, data_dir, "tickets")["tickets"], cfg)


@job
def customer_identity_groups(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Retail and salon customers that are one person."""
    t = _t(spark, data_dir, "shoppers", "service_customers")
    return affinity.customer_identity_groups(t["shoppers"], t["service_customers"], cfg)


@job
def products_bought_together(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Products found on one ticket, and how much more often than chance."""
    return affinity.products_bought_together(_t(spark, data_dir, "ticket_lines")["ticket_lines"])


@job
def sales_vs_prior_year(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Daily and year-to-date revenue per store beside the same weekdays a year earlier."""
    t = _t(spark, data_dir, "service_tickets", "store_register")
    return reviews.sales_vs_prior_year(_sales(spark, data_dir, cfg), t["service_tickets"], t["store_register"], cfg)


# Planning and data checks ---------------------------------------------------------

@job
def replenishment_plan(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """What stores that run short get from the distribution centre, and what must be bought."""
    return planning.replenishment_plan(stock_cover(spark, data_dir, cfg), cfg)


@job
def revenue_forecast(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Each store's revenue for the next three months, with a test on the last three."""
    return planning.revenue_forecast(_t(spark, data_dir, "tickets")["tickets"], cfg)


@job
def salon_export_faults(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Missing, unreadable and misread cells of the salon exports."""
    t = _t(spark, data_dir, "service_tickets", "service_payments", "store_register")
    return checks.salon_export_faults(t["service_tickets"], t["service_payments"], t["store_register"])


@job
def unmatched_star_keys(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Rows of the facts and of the product dimension whose keys name no dimension row."""
    products_, stores_ = _product_dim(spark, data_dir, cfg), _store_dim(spark, data_dir, cfg)
    positions = _positions(spark, data_dir, cfg)
    return checks.unmatched_keys([
        ("sales_fact", _sales_fact(spark, data_dir, cfg), {
            "customer_key": _customer_dim(spark, data_dir, cfg), "seller_key": _seller_dim(spark, data_dir, cfg),
            "product_key": products_, "store_key": stores_}),
        ("stock_fact", stock.stock_fact(positions, cfg), {
            "product_key": products_, "store_key": stores_,
            "warehouse_code": stock.warehouse_dim(positions, _registers(spark, data_dir), cfg)}),
        ("product_dim", products_, {"supplier_key": _supplier_dim(spark, data_dir, cfg)})])


# The reporting layer --------------------------------------------------------------

@job
def publish_star_schema(spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT, target: str | None = None) -> DataFrame:
    """Publish every fact, dimension and finance table to ``target`` (default a new folder) and count their rows."""
    t = _t(spark, data_dir, "tickets", "ticket_lines", "ticket_returns", "service_tickets", "card_payments", "service_payments",
           "shoppers", "service_customers", "products", "stock_levels", "inventory_counts", "payables", "registers",
           "store_register", "accounts")
    return publish.publish_star_schema(t, target or run_folder(spark, "published"), run_folder(spark, "stage"), cfg)
