"""Reports on made-up rows: repeats, missing partners and small groups."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.plans import jobs, ledger, reports

T = dt.datetime(2024, 5, 2, 10)


def test_items_follow_their_own_store_and_month(spark):
    # Made-up tickets: one header row repeated, and a line whose sale has no header.
    sales = spark.createDataFrame([("1", T, Decimal("10.00"))] * 2, "store_code string, sold_at timestamp_ntz, net_total decimal(18,2)")
    lines = spark.createDataFrame([("1 ", T, Decimal("3.00")), ("1", T, Decimal("4.00"))],
                                  "store_code string, line_at timestamp_ntz, qty decimal(18,2)")
    row = reports.store_month_kpis(sales, lines).collect()
    assert [(r.tickets, r.items_sold, r.items_per_ticket) for r in row] == [(2, Decimal("7.00"), 3.5)]


def test_every_payment_counts(spark):
    pay = spark.createDataFrame([("1", T, "CASH", Decimal("2.00"))] * 2 + [("1", T, "DEBIT", Decimal("4.00"))],
                                "store_code string, posted_at timestamp_ntz, payment_type string, amount decimal(18,2)")
    got = sorted((r.payment_type, r.postings, r.share) for r in reports.payment_type_mix(pay).collect())
    assert got == [("CASH", 2, 0.5), ("DEBIT", 1, 0.5)]


def test_equal_sale_codes_of_two_salons_are_two_tickets(spark):
    sales = spark.createDataFrame([], "seller_code string, sold_at timestamp_ntz, store_code string, sale_code string, net_total decimal(18,2)")
    salon = spark.createDataFrame([(s, "7", "p1", "2024-05-02 10:00:00", "1,00") for s in ("5998", "5999", "5999")],
                                  "store_code string, sale_code string, professional_code string, sold_at string, billed_amount string")
    row = reports.seller_monthly_sales(sales, salon).first()
    assert (row.tickets, row.revenue) == (2, Decimal("3.00"))


def test_reach_is_close_in_thousands_of_small_groups(spark):
    sales = spark.range(3000).select(F.col("id").cast("string").alias("store_code"), F.lit(T).cast("timestamp_ntz").alias("sold_at"),
                                     F.explode(F.sequence(F.lit(0), F.col("id") % 19)).alias("c"))
    sales = sales.withColumn("customer_code", F.concat("store_code", F.lit("-"), F.col("c").cast("string")))
    wrong = reports.approx_customer_reach(sales).where(
        F.abs(F.col("buyers_estimate") - (F.col("store_code").cast("int") % 19 + 1)) > 0.05 * (F.col("store_code").cast("int") % 19 + 1))
    assert wrong.count() == 0


def test_the_stream_goes_on_where_it_stopped(spark, small_dir, scratch):
    tickets = spark.read.parquet(f"{small_dir}/tickets.parquet")
    tickets.limit(100).write.parquet(f"{scratch}/data/tickets.parquet")  # a table of several files
    first = jobs.streaming_monthly_revenue(spark, f"{scratch}/data", work=f"{scratch}/work").agg(F.sum("revenue")).first()[0]
    assert jobs.streaming_monthly_revenue(spark, f"{scratch}/data", work=f"{scratch}/work").agg(F.sum("revenue")).first()[0] == first
    tickets.limit(100).write.mode("append").parquet(f"{scratch}/data/tickets.parquet")
    assert jobs.streaming_monthly_revenue(spark, f"{scratch}/data", work=f"{scratch}/work").agg(F.sum("revenue")).first()[0] == 2 * first


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sales_rows_shuffle_without_what_follows_from_them(spark, small_dir, odd_dir, which):
    fact = jobs.sales_fact(spark, small_dir if which == "small" else odd_dir)
    essential = ledger.essential_columns(fact)
    assert len(essential.columns) < len(fact.columns) - 10
    back, own = ledger.all_columns(essential), fact.drop("origin")
    assert back.dtypes == own.dtypes
    assert back.exceptAll(own).isEmpty() and own.exceptAll(back).isEmpty()
