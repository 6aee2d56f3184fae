"""Whole-pipeline invariants on the small tables."""

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tillbook.plans import jobs


def _sum(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_ledger_is_the_sum_of_its_parts(spark, small_dir):
    ledger = jobs.retail_ledger(spark, small_dir)
    parts = [jobs.sale_headers(spark, small_dir), jobs.sold_item_rows(spark, small_dir),
             jobs.returned_item_rows(spark, small_dir), jobs.sales_archive(spark, small_dir)]
    assert ledger.count() == sum(p.count() for p in parts)
    for col in ("net_total", "item_amount", "item_return_amount"):
        assert _sum(ledger, col) == sum(_sum(p, col) for p in parts)
    kinds = {r.row_kind: r["count"] for r in ledger.groupBy("row_kind").count().collect()}
    assert set(kinds) == {"header", "item", "return"}


def test_dimension_keys_are_unique(spark, small_dir):
    for name, key in [("customer_dim", "customer_key"), ("product_dim", "product_key"), ("store_dim", "store_key"),
                      ("seller_dim", "seller_key"), ("supplier_dim", "supplier_key"),
                      ("warehouse_dim", "warehouse_code"), ("sales_calendar", "date")]:
        df = getattr(jobs, name)(spark, small_dir)
        assert df.count() == df.select(key).distinct().count(), name
        assert df.filter(F.col(key).isNull()).count() == 0, name


def test_views_keep_the_fact_rows(spark, small_dir):
    fact = jobs.sales_fact(spark, small_dir).count()
    for name in ("sales_by_customer", "sales_by_product", "sales_by_seller", "sales_by_date_supplier"):
        assert getattr(jobs, name)(spark, small_dir).count() == fact, name
    assert jobs.stock_by_product(spark, small_dir).count() == jobs.stock_positions(spark, small_dir).count()
    assert jobs.sales_with_stock(spark, small_dir).count() >= fact


def test_allocation_shares_and_pools(spark, small_dir):
    alloc = jobs.dc_cost_allocation(spark, small_dir)
    per_month = alloc.groupBy("month").agg(F.sum("share").alias("s"), F.sum("contribution_a").alias("a"),
                                           F.first("pool_a", ignorenulls=True).alias("pool")).collect()
    for r in per_month:
        if r.s is not None:
            assert abs(r.s - 1.0) < 1e-9
        if r.pool is not None and r.a is not None:
            assert abs(r.a - float(r.pool)) < 1e-6


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = jobs.customer_last_seller(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.customer_last_seller(spark, small_dir)
        assert rows_of_spark(a) == rows_of_spark(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_pnl_has_every_entry_kind(spark, small_dir):
    groups = {r.group_code for r in jobs.pnl_ledger(spark, small_dir).select("group_code").distinct().collect()}
    assert {14, 15, 19, 20, 21, 22, 23, 24} <= groups


def test_reach_estimates_lie_within_five_percent(spark, small_dir, odd_dir):
    from tillbook.functions import month_start, normalize_code
    from tillbook.plans.sales import retail_sales
    for path in (small_dir, odd_dir):
        est = jobs.approx_customer_reach(spark, path)
        sales = retail_sales(spark.read.parquet(f"{path}/tickets.parquet")).filter(F.col("customer_code").isNotNull())
        exact = sales.groupBy("store_code", month_start("sold_at").alias("month")).agg(
            F.count_distinct(normalize_code("customer_code")).alias("exact"))
        both = exact.join(est, ["store_code", "month"], "full_outer").collect()
        assert both and all(r.exact is not None and r.buyers_estimate is not None for r in both)
        assert all(abs(r.buyers_estimate - r.exact) <= 0.05 * r.exact for r in both)


def test_sales_fact_is_both_ledgers(spark, odd_dir):
    fact = jobs.sales_fact(spark, odd_dir)
    retail = jobs.retail_ledger(spark, odd_dir)
    services = jobs.service_ledger(spark, odd_dir)
    assert fact.count() == retail.count() + services.count()
    assert fact.filter(F.col("origin") == "SERVICES").count() == spark.read.parquet(
        f"{odd_dir}/service_tickets.parquet").count()
    for col in ("net_total", "item_amount", "cost_total"):
        assert _sum(fact, col) == (_sum(retail, col) or 0) + (_sum(services, col) or 0)


def test_pnl_entries_follow_their_inputs(spark, odd_dir):
    pnl = jobs.pnl_ledger(spark, odd_dir)
    revenue = jobs.actual_revenue(spark, odd_dir)
    payables = spark.read.parquet(f"{odd_dir}/payables.parquet")
    alloc = jobs.dc_cost_allocation(spark, odd_dir)
    retail_rows = revenue.filter(F.col("group_code") == 14).count()
    salon_rows = revenue.filter(F.col("group_code") == 15).count()
    expected = payables.count() + 4 * retail_rows + 3 * salon_rows + 2 * alloc.count()
    assert pnl.count() == expected
    derived = pnl.filter(F.col("invoice_no") == 0)
    assert derived.filter((F.col("group_code") == 20)).count() == revenue.count()
    revenue_total = _sum(revenue, "revenue")
    assert _sum(pnl.filter(F.col("group_code").isin(14, 15) & (F.col("invoice_no") == 0)), "amount") == revenue_total


def test_customer_dim_carries_the_scores(spark, small_dir):
    dim = jobs.customer_dim(spark, small_dir)
    scores = jobs.customer_rfm_scores(spark, small_dir)
    retail = dim.filter(F.col("source_system") == "RETAIL")
    assert retail.count() == scores.count()
    cols = ["customer_code", "recency_days", "recency_band", "frequency", "frequency_band", "avg_ticket", "active",
            "score", "age", "age_band"]
    assert rows_of_spark(retail.select(*cols)) == rows_of_spark(scores.select(*cols))
    salon = spark.read.parquet(f"{small_dir}/service_customers.parquet")
    assert dim.filter(F.col("source_system") == "SERVICES").count() == salon.select("code").distinct().count()


def test_fact_keys_find_their_dimension_rows(spark, small_dir):
    fact = jobs.sales_fact(spark, small_dir)
    sellers = jobs.seller_dim(spark, small_dir).select("seller_key")
    keys = fact.select("seller_key").filter(F.col("seller_key").isNotNull()).distinct()
    assert keys.join(sellers, "seller_key", "left_anti").count() == 0
    payments = jobs.payments_fact(spark, small_dir)
    retail, salon = (payments.filter(F.col("source_system") == tag) for tag in ("RETAIL", "SERVICES"))
    assert _sum(retail, "amount") == _sum(jobs.retail_payments_summary(spark, small_dir), "amount")
    assert salon.count() == spark.read.parquet(f"{small_dir}/service_payments.parquet").count()
