"""Tables kept in parts: only parts whose rows changed are written."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tillbook.plans import jobs
from tillbook.plans.loads import KEYED_SNAPSHOTS
from tillbook.plans.refresh import refresh_ledger
from tillbook.sources import load_keyed_snapshot, read_raw
from tillbook.sources.parts import read_parts, replace_parts
from tillbook.sources.sinks import dedupe_snapshot

L = dt.datetime(2025, 1, 1, 3)


def files(folder: str) -> dict:
    found = {}
    for path in Path(folder).glob("part=*/*.parquet"):
        found.setdefault(path.parent.name.removeprefix("part="), set()).add((path.name, path.stat().st_mtime_ns))
    return found


def test_merge_rewrites_changed_buckets_only(spark, small_dir, scratch):
    target = f"{scratch}/shoppers"
    before, snapshot = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("previous_shoppers", "shoppers"))
    keys, order = KEYED_SNAPSHOTS["shoppers"]
    load_keyed_snapshot(before.drop("loaded_at"), target, keys, L - dt.timedelta(days=1), order)
    load_keyed_snapshot(snapshot, target, keys, L, order)
    expected = rows_of_spark(dedupe_snapshot(snapshot, keys, order).withColumn("loaded_at", F.lit(str(L)).cast("timestamp_ntz")))
    assert rows_of_spark(read_raw(spark, target)) == expected

    old = files(target)
    one = snapshot.withColumn("email", F.when(F.col("code") == "1", "new@mail.example").otherwise(F.col("email")))
    load_keyed_snapshot(one, target, keys, L, order)
    new = files(target)
    assert len([part for part in old if old[part] != new[part]]) == 2  # the shopper's bucket and the load time
    load_keyed_snapshot(snapshot, target, keys, L, order)
    assert rows_of_spark(read_raw(spark, target)) == expected


def test_parts_count_repeats_and_nulls_and_can_become_empty(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "k string, a string, b string")

    target, part = f"{scratch}/t", F.col("k")
    first = [("x", None, "1"), ("x", None, "1"), ("y", "2", None), ("z", "3", "3")]
    assert replace_parts(rows(*first), target, part) == ["x", "y", "z"]
    assert replace_parts(rows(*reversed(first)), target, part) == []
    assert replace_parts(rows(*first[1:3]), target, part, within=["x", "y"]) == ["x"]
    assert replace_parts(rows(("x", None, "1"), ("y", None, "2")), target, part) == ["y", "z"]
    assert sorted(map(tuple, read_parts(spark, target).collect())) == [("x", None, "1"), ("y", None, "2")]
    assert replace_parts(rows(), target, part) == ["x", "y"] and read_parts(spark, target).count() == 0


def test_a_late_row_changes_one_month_of_the_ledger(spark, small_dir, scratch):
    target = f"{scratch}/ledger"
    tickets, lines, returns = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("tickets", "ticket_lines", "ticket_returns"))
    late = (F.col("sold_at") >= "2023-05-01") & (F.col("sold_at") < "2023-05-09")
    first = refresh_ledger(tickets.where(~late), lines, returns, target)
    assert first.where("not replaced").count() == 0
    old = files(target)
    report = refresh_ledger(tickets, lines, returns, target)
    assert [str(r.month) for r in report.where("replaced").collect()] == ["2023-05-01"]
    assert [part for part, own in files(target).items() if own != old[part]] == ["2023-05-01"]
    assert rows_of_spark(read_parts(spark, target)) == rows_of_spark(jobs.retail_ledger(spark, small_dir))
    assert refresh_ledger(tickets, lines, returns, target).where("replaced").count() == 0


def test_a_line_without_a_ticket_replaces_no_month(spark, small_dir, scratch):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("tickets", "ticket_lines", "ticket_returns")]
    refresh_ledger(*tables, f"{scratch}/ledger")
    stray = tables[1].limit(1).withColumn("sale_code", F.lit("no such sale"))
    assert refresh_ledger(tables[0], tables[1].union(stray), tables[2], f"{scratch}/ledger").where("replaced").count() == 0


def test_a_refresh_reads_a_table_once_to_compare_and_once_to_build(spark, small_dir, scratch):
    tickets, lines, returns = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("tickets", "ticket_lines", "ticket_returns"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    seen, late = returns.mapInArrow(counted, returns.schema), F.col("sold_at") >= "2024-12-01"
    for current, reads in ((tickets.where(~late), 2), (tickets, 4), (tickets, 5)):  # a new ledger, a changed one, the same
        refresh_ledger(current, lines, seen, f"{scratch}/ledger")
        assert read.value == reads * returns.count()


def test_a_new_table_without_rows_has_no_parts(spark, scratch):
    none = spark.createDataFrame([], "k string, a string")
    assert replace_parts(none, f"{scratch}/t", F.col("k")) == []
    assert replace_parts(none, f"{scratch}/noted", F.col("k"), note="empty") == []
