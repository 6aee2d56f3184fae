"""Physical plans: filters reach the scan, no Python runs, no cartesian products."""

import pytest

from tests.oracle import rows_of_spark
from tillbook.plans import jobs, ledger
from tillbook.sources import write_bucketed

HEAVY = ["sales_fact", "pnl_by_hierarchy", "sales_with_stock", "customer_dim", "expense_budget",
         "customer_profile", "product_profile", "sales_by_customer", "sales_archive"]


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    # The budget gives every month and store every rate: a product of two aggregated tables, and the only one.
    products = () if name in ("expense_budget", "pnl_by_hierarchy") else ("CartesianProduct", "BroadcastNestedLoopJoin")
    for bad in ("BatchEvalPython", "ArrowEvalPython", *products):
        assert bad not in plan, f"{name} plans {bad}"


def test_date_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.sold_item_rows(spark, small_dir))
    assert "GreaterThanOrEqual(line_at,2021-01-01T00:00)" in plan
    assert "LessThan(line_at,2025-01-02T00:00)" in plan
    assert "GreaterThanOrEqual(sold_at,2021-01-01T00:00)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.store_last_sale(spark, small_dir))
    assert "ReadSchema: struct<store_code:string,sold_at:timestamp_ntz>\n" in plan


def test_bucketed_tables_join_without_a_shuffle(spark, small_dir, scratch):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("tickets", "ticket_lines")]
    stored = [write_bucketed(t, f"bucketed_{i}", f"{scratch}/{i}", ["store_code", "sale_code"], 4) for i, t in enumerate(tables)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for match in ("day", "instant"):
            rows = ledger.sold_items(*stored, match=match)
            assert "SortMergeJoin" in _plan(rows) and "Exchange" not in _plan(rows)
            assert "Exchange" in _plan(ledger.sold_items(*tables, match=match))
            assert rows_of_spark(rows) == rows_of_spark(ledger.sold_items(*tables, match=match))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for i in range(2):
            spark.sql(f"DROP TABLE bucketed_{i}")
