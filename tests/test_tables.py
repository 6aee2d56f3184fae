"""Catalog lookup across layers, table creation and appends, conforming and default filling."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from tillbook.operators import conform, fill_defaults, union_distinct
from tillbook.sources import create_table, read_table, write_table


def test_read_table_takes_the_most_refined_layer(spark):
    for db in ("t_gold", "t_silver"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.createDataFrame([("silver",)], "v string").write.mode("overwrite").saveAsTable("t_silver.items")
    spark.createDataFrame([("gold",)], "v string").write.mode("overwrite").saveAsTable("t_gold.items")
    assert read_table(spark, "items", ["t_gold", "t_silver"]).first().v == "gold"
    assert read_table(spark, "items", ["t_missing", "t_silver"]).first().v == "silver"
    with pytest.raises(LookupError):
        read_table(spark, "absent", ["t_gold", "t_silver"])


def test_create_then_append(spark, scratch):
    target = f"{scratch}/t"
    df = spark.createDataFrame([("a", dt.datetime(2024, 5, 1))], "k string, at timestamp_ntz")
    create_table(df, target, partition_by=[F.year("at")])
    with pytest.raises(Exception):
        create_table(df, target)
    write_table(spark.createDataFrame([(dt.datetime(2025, 1, 1), "b")], "at timestamp_ntz, k string"), target, "append",
                partition_by=[F.year("at")])
    back = spark.read.parquet(target)
    assert sorted((r.k, r.loaded_year) for r in back.collect()) == [("a", 2024), ("b", 2025)]


def test_conform_casts_renames_and_fills(spark):
    df = spark.createDataFrame([("12.5", "x", "abc")], "amount string, Code string, bad string")
    schema = StructType([StructField("code", StringType()), StructField("value", DecimalType(18, 2)),
                         StructField("qty", IntegerType()), StructField("tag", StringType()),
                         StructField("bad", DecimalType(18, 2))])
    out = conform(df, schema, rename={"value": "amount"}, defaults={"tag": "RETAIL"})
    assert out.dtypes == [("code", "string"), ("value", "decimal(18,2)"), ("qty", "int"), ("tag", "string"),
                          ("bad", "decimal(18,2)")]
    assert tuple(out.first()) == ("x", Decimal("12.50"), None, "RETAIL", None)


def test_fill_defaults_with_and_without_blanks(spark):
    df = spark.createDataFrame([(None, "  "), ("A", "")], "cls string, buyer string")
    plain = [tuple(r) for r in fill_defaults(df, {"cls": "N/A", "buyer": "0"}).collect()]
    blank = [tuple(r) for r in fill_defaults(df, {"cls": "N/A", "buyer": "0"}, blanks=True).collect()]
    assert plain == [("N/A", "  "), ("A", "")]
    assert blank == [("N/A", "0"), ("A", "0")]


def test_union_distinct_adds_a_member_once(spark):
    a = spark.createDataFrame([("1", "main"), ("1", "main")], "code string, name string")
    member = spark.range(1).select(F.lit("0").alias("code"), F.lit("N/A").alias("name"))
    out = union_distinct([a, member, member])
    assert sorted(tuple(r) for r in out.collect()) == [("0", "N/A"), ("1", "main")]


def test_parse_local_decimals_skips_absent_columns(spark):
    from tillbook.operators import parse_local_decimals
    df = spark.createDataFrame([("1.234,56", "x")], "billed string, other string")
    out = parse_local_decimals(df, ["billed", "discount"])
    assert out.dtypes == [("billed", "decimal(18,2)"), ("other", "string")]
    assert out.first().billed == Decimal("1234.56")


def test_load_snapshot_chooses_merge_by_keys(spark, scratch):
    from tillbook.sources import load_snapshot
    from tillbook.sources import read_raw
    df = spark.createDataFrame([("1", "b"), ("1", "a")], "code string, name string")
    at = dt.datetime(2025, 1, 1)
    assert load_snapshot(df, f"{scratch}/full", at)
    assert load_snapshot(df, f"{scratch}/keyed", at, keys=["code"])
    assert read_raw(spark, f"{scratch}/full").count() == 2
    assert [r.name for r in read_raw(spark, f"{scratch}/keyed").collect()] == ["a"]
