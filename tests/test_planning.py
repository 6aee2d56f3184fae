"""Planning, data checks and the publishing run, on made-up rows and the small tables."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tillbook.plans import jobs, publish
from tillbook.plans.sales import monthly_sales
from tillbook.sources import read_tables

COVER = "product_code string, store_code string, on_hand decimal(38,2), units_sold decimal(38,2)"


def _tickets(spark, rows):
    return spark.createDataFrame([(s, dt.datetime(y, m, 5), Decimal(a), Decimal(0)) for s, y, m, a in rows],
                                 "store_code string, sold_at timestamp_ntz, net_amount decimal(18,2), return_amount decimal(18,2)")


def test_forecast_beats_last_years_month(spark, data_root):
    path = str(data_root / "sf0.01")
    rows = jobs.revenue_forecast(spark, path).where("actual is not null")
    last_year = spark.read.parquet(f"{path}/tickets.parquet").groupBy(
        F.rtrim(F.upper("store_code")).alias("store_code"), F.add_months(F.trunc("sold_at", "MM"), 12).alias("month")).agg(
        F.sum(F.col("net_amount") - F.col("return_amount")).alias("naive"))
    error = rows.join(last_year, ["store_code", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.coalesce("naive", F.lit(0)) - F.col("actual")))).first()
    assert error[0] < float(error[1])


def test_published_tables_equal_their_jobs(spark, odd_dir, scratch):
    first = {r.table_name: r.row_count for r in jobs.publish_star_schema(spark, odd_dir, target=scratch).collect()}
    assert len(first) == 20
    for name in first:
        built, stored = getattr(jobs, name)(spark, odd_dir), spark.read.parquet(f"{scratch}/{name}")
        assert stored.columns == built.columns, name
        assert first[name] == built.count(), name
        assert stored.exceptAll(built).isEmpty() or name in ("dc_cost_allocation", "expense_budget"), name
    again = {r.table_name: r.row_count for r in jobs.publish_star_schema(spark, odd_dir, target=scratch).collect()}
    assert again == first


def test_publishing_reads_each_large_table_few_times(spark, small_dir, scratch):
    names = ("tickets", "ticket_lines", "ticket_returns", "service_tickets", "card_payments", "service_payments", "shoppers", "service_customers",
             "products", "stock_levels", "inventory_counts", "payables", "registers", "store_register", "accounts")
    tables, read = read_tables(spark, small_dir, *names), spark.sparkContext.accumulator(0)
    headers = tables["tickets"].count()

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tables["tickets"] = tables["tickets"].mapInArrow(counted, tables["tickets"].schema)
    publish.publish_star_schema(tables, f"{scratch}/published", f"{scratch}/stage")
    # twice each for the ledger and the customers, once each for the history, the sellers, the calendar and the monthly sales
    assert read.value <= 8 * headers
    assert {path.name for path in Path(f"{scratch}/stage").iterdir()} == {"monthly_sales", "product_sale_span"}


def test_monthly_sales_keep_stores_and_months_without_amounts(spark):
    # Made-up sales: no store, no amounts, and two of one month.
    rows = [(None, dt.datetime(2024, 1, 2, 3), Decimal(5), None), ("1", dt.datetime(2024, 1, 31, 23), None, None),
            ("1", dt.datetime(2024, 2, 1), Decimal(1), Decimal(2)), ("1", dt.datetime(2024, 2, 1, 9), Decimal(3), None)]
    sales = spark.createDataFrame(rows, "store_code string, sold_at timestamp_ntz, net_total decimal(18,2), cost decimal(18,2)")
    assert {tuple(r) for r in monthly_sales(sales).collect()} == {
        (None, dt.datetime(2024, 1, 1), 5, None), ("1", dt.datetime(2024, 1, 1), None, None), ("1", dt.datetime(2024, 2, 1), 4, 2)}


def test_star_keys_of_the_tables(spark, odd_dir):
    got = {(r.table_name, r.key_column): r for r in jobs.unmatched_star_keys(spark, odd_dir).collect()}
    fact, houses = jobs.stock_fact(spark, odd_dir), jobs.warehouse_dim(spark, odd_dir)
    lost = fact.where("warehouse_code is not null").join(houses, "warehouse_code", "left_anti")
    row = got["stock_fact", "warehouse_code"]
    assert len(got) == 8
    assert (row.row_count, row.unmatched_rows, row.unmatched_keys) == (
        fact.count(), lost.count(), lost.select("warehouse_code").distinct().count())
