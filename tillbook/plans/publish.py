"""The whole reporting layer in one run: every fact, dimension and finance table, each built once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import parse_timestamp_text
from tillbook.plans import calendar, customers, finance, ledger, payments, products, stock, stores
from tillbook.plans.loads import publish_copy
from tillbook.plans.sales import monthly_sales, retail_sales, sales_history
from tillbook.sources import write_stage


def publish_star_schema(tables: Mapping[str, DataFrame], target: str, stage: str, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Build and publish twenty tables under ``target``, replacing the previous ones, and count their rows.

    ``tables`` holds the raw tables by name.  The monthly sales and the products' sale spans, which several
    tables need, are written to the new folder ``stage``; a table that others build on is read back as
    published.  So each join of the large tables runs once and the ledger is written once.  The first
    failure ends the run with its error; a new run over the same input gives the same tables.

    Returns table_name and row_count, counted on the published files.
    """
    t, out = tables, {}
    spark = t["tickets"].sparkSession

    def publish(name: str, table: DataFrame) -> DataFrame:
        out[name] = publish_copy(table, f"{target}/{name}")
        return out[name]

    sales = retail_sales(t["tickets"], cfg)
    register, registers, salon = t["store_register"], t["registers"], t["service_tickets"]

    retail = ledger.retail_ledger(t["tickets"], t["ticket_lines"], t["ticket_returns"], cfg)
    fact = publish("sales_fact", ledger.sales_fact(retail, ledger.service_ledger(salon, register, cfg), cfg))
    publish("sales_history_5y", sales_history(t["tickets"], cfg))
    publish("payments_fact", payments.payments_fact(
        payments.retail_payments_summary(t["card_payments"], cfg), t["service_payments"], register, cfg))
    positions = stock.stock_positions(t["stock_levels"], cfg)
    publish("stock_fact", stock.stock_fact(positions, cfg))

    span = write_stage(products.product_sale_span(fact.where(F.col("row_kind") != "service")), f"{stage}/product_sale_span")
    publish("product_profile", products.product_profile(t["products"], span, cfg))
    publish("product_dim", products.product_dim(t["products"], span, products.product_class(t["inventory_counts"]), registers, cfg))
    publish("customer_dim", customers.customer_dim(t["shoppers"], sales, register, t["service_customers"], cfg))
    publish("seller_dim", stores.seller_dim(sales, salon, registers, cfg))
    publish("supplier_dim", stores.supplier_dim(t["products"], registers, cfg))
    publish("warehouse_dim", stock.warehouse_dim(positions, registers, cfg))
    publish("store_directory", stores.store_directory(register, cfg))
    publish("store_dim", stores.store_dim(register, cfg))
    publish("sales_calendar", calendar.sales_calendar([sales.select("sold_at"), salon.select(parse_timestamp_text("sold_at"))], cfg))

    expenses = publish("actual_expenses", finance.actual_expenses(t["payables"], t["accounts"]))
    monthly = write_stage(monthly_sales(sales), f"{stage}/monthly_sales")
    revenue = publish("actual_revenue", finance.actual_revenue(monthly, salon, register, cfg))
    budget = publish("expense_budget", finance.expense_budget(
        finance.budget_base(monthly, salon, register), finance.budget_rates(t["accounts"])))
    publish("finance_calendar", calendar.finance_calendar(budget))
    publish("expense_targets", finance.expense_targets(t["payables"], t["accounts"], cfg))
    allocation = publish("dc_cost_allocation", finance.dc_cost_allocation(revenue, expenses, cfg))
    publish("pnl_ledger", finance.pnl_ledger(expenses, revenue, allocation, cfg))

    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{target}/{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name in out])
