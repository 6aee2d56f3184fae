"""Table operators: lookups, top-1 per key, slices and group shares."""

import datetime as dt

from pyspark.sql import functions as F

from tillbook.operators import hot_keys, join_lines, latest_per_key, lookup, stack_slices, with_group_share
from tillbook.operators.filters import trailing_start
from tillbook.operators.groups import connected_components


def test_lookup_keeps_unmatched_and_null_keys(spark):
    fact = spark.createDataFrame([("a", 1), (None, 2), ("z", 3), (None, 4)], "k string, v int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B")], "k string, name string")
    got = sorted((r.v, r.name) for r in lookup(fact, dim, "k").collect())
    assert got == [(1, "A"), (2, None), (3, None), (4, None)]
    inner = lookup(fact, dim, "k", how="inner").collect()
    assert [(r.v, r.name) for r in inner] == [(1, "A")]


def test_lookup_shuffle_path_spreads_null_keys(spark):
    fact = spark.range(0, 2000).select(F.when(F.col("id") < 0, F.lit("a")).alias("k"), F.col("id"))
    dim = spark.createDataFrame([("a", "A")], "k string, name string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = lookup(fact, dim, "k")
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "xxhash64" in plan
        per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_task) > 1 and max(r["count"] for r in per_task) < 2000
        assert out.filter(F.col("name").isNull()).count() == 2000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_latest_per_key_is_order_independent(spark):
    rows = [("c", dt.datetime(2024, 1, 2), "s2"), ("c", dt.datetime(2024, 1, 2), "s1"), ("c", None, "s0"),
            ("c", dt.datetime(2024, 1, 2), None), ("d", None, "x"), ("d", None, None)]
    df = spark.createDataFrame(rows, "c string, t timestamp_ntz, s string")
    want = None
    for n in (1, 3, 5):
        got = sorted(latest_per_key(df.repartition(n), ["c"], [F.col("t").desc_nulls_last()], ["s"]).collect())
        want = want or got
        assert got == want
    assert [(r.c, r.s) for r in want] == [("c", "s1"), ("d", "x")]


def test_join_lines_day_and_instant(spark):
    headers = spark.createDataFrame([("1", "9", dt.datetime(2024, 1, 1, 10)), ("1 ", "9", dt.datetime(2024, 1, 1, 10))],
                                    "store_code string, sale_code string, sold_at timestamp_ntz")
    lines = spark.createDataFrame([("1", "9", dt.datetime(2024, 1, 1, 10, 30)), ("1", "9", dt.datetime(2024, 1, 2, 0, 5))],
                                  "store_code string, sale_code string, line_at timestamp_ntz")
    assert join_lines(headers, lines, "day").count() == 1
    assert join_lines(headers, lines, "instant").count() == 0


def test_slices_count_every_name(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    rows, counts = stack_slices({"a": a, "b": a.limit(0)})
    assert rows.count() == 2
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 2), ("b", 0), ("total", 2)]


def test_group_share_sums_to_one(spark):
    df = spark.createDataFrame([("m", 3.0), ("m", 1.0), ("n", 0.0)], "g string, v double")
    got = {(r.g, r.v): r.share for r in with_group_share(df, ["g"], "v").collect()}
    assert got[("m", 3.0)] == 0.75 and got[("m", 1.0)] == 0.25 and got[("n", 0.0)] is None


def test_trailing_start():
    assert trailing_start(dt.date(2025, 1, 1), 12, inclusive=False) == dt.date(2024, 1, 2)
    assert trailing_start(dt.date(2025, 1, 1), 6, inclusive=True) == dt.date(2024, 7, 1)
    assert trailing_start(dt.date(2025, 3, 31), 1, inclusive=True) == dt.date(2025, 2, 28)


def test_hot_keys_are_those_with_a_large_share(spark):
    fact = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("k"))
    expected = spark.sql("select xxhash64('hot') as h").first().h
    assert hot_keys(fact, "k") == [expected] and hot_keys(fact.limit(0), "k") == []


def test_lookup_spreads_hot_keys_and_no_others(spark):
    fact = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"), F.col("id"))
    names = [("hot", "H")] + [(f"k{i}", f"name {i}") for i in range(1, 900, 3)]
    dim = spark.createDataFrame(names, "k string, name string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hot = hot_keys(fact, "k")
        out = lookup(fact, dim, "k", hot=hot)
        assert out.columns == ["k", "id", "name"] and out.count() == 3000
        assert out.filter(F.col("name") == "H").count() == 1000
        assert out.filter(F.col("name").startswith("name")).count() == 300
        tasks = [r["count"] for r in out.filter(F.col("k") == "hot").groupBy(F.spark_partition_id()).count().collect()]
        assert len(tasks) == 4 and max(tasks) < 500  # all tasks of the test session
        # asked from the other side: each dimension row meets one salt, the hot one all of them
        repeated = lookup(dim, dim.select("k", F.col("name").alias("again")), "k", hot=hot)
        assert repeated.count() == len(names)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_components_gather_no_table_on_the_driver(spark, monkeypatch, capsys):
    links = spark.createDataFrame([(500, i) for i in range(20)] + [(i, i + 1) for i in range(30, 60)] + [(None, 3), (7, None), (8, 8)], "a long, b long")
    checkpoint = type(links).checkpoint

    def shown(df):
        done = checkpoint(df)
        df.explain()  # joins as they ran: Spark may choose a broadcast only while running
        return done

    monkeypatch.setattr(type(links), "checkpoint", shown)
    found = connected_components(links)
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert dict(map(tuple, found.collect())) == {i: 0 for i in [*range(20), 500]} | {i: 30 for i in range(30, 61)}
