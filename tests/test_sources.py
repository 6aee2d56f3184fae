"""Sinks and sources: snapshot loads, merges, CSV round trips and the newest-export pick."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.operators import clean_headers
from tillbook.sources import (
    load_full_snapshot,
    load_keyed_snapshot,
    merge_actions,
    read_latest_csv,
    sql_transform,
    write_csv_snapshot,
    write_table,
)
from tillbook.plans.loads import load_full, load_keyed
from tillbook.sources import read_raw

L = dt.datetime(2025, 1, 1)


def test_full_snapshot_load_is_idempotent_and_skips_empty(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    target = f"{scratch}/raw"
    assert load_full_snapshot(df, target, L)
    first = sorted(read_raw(spark, target).collect())
    assert load_full_snapshot(df, target, L)
    assert sorted(read_raw(spark, target).collect()) == first
    assert len(first) == 3 and {r.loaded_at for r in first} == {L}
    assert os.path.isdir(f"{target}/loaded_year=2025")
    assert not load_full_snapshot(df.limit(0), target, L)
    assert len(read_raw(spark, target).collect()) == 3


def test_overwrite_keeps_the_table_schema(spark, scratch):
    target = f"{scratch}/t"
    write_table(spark.createDataFrame([("a", 1)], "k string, v bigint"), target, "overwrite")
    write_table(spark.createDataFrame([(2, "b")], "v int, k string"), target, "overwrite")
    back = spark.read.parquet(target)
    assert back.dtypes == [("k", "string"), ("v", "bigint")] and back.collect()[0].k == "b"
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([("c",)], "k string"), target, "overwrite")
    with pytest.raises(ValueError):
        write_table(back, target, "upsert")


def test_keyed_load_dedupes_deterministically(spark, scratch):
    rows = [("1", "b", None), ("1", "a", "x"), ("1", "a", None), (None, "z", None), (None, "y", None), ("2", "q", None)]
    df = spark.createDataFrame(rows, "code string, name string, email string")
    target = f"{scratch}/shoppers"
    assert load_keyed_snapshot(df.repartition(3), target, ["code"], L, ["name", "email"])
    got = sorted((r.code or "", r.name, r.email) for r in read_raw(spark, target).collect())
    assert got == [("", "y", None), ("1", "a", "x"), ("2", "q", None)]
    with pytest.raises(ValueError):
        load_keyed_snapshot(df, target, ["missing"], L)


def test_merge_actions(spark):
    prev = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c"), (None, "n")], "code string, v string")
    snap = spark.createDataFrame([("1", "a"), ("2", "B"), ("4", "d"), (None, "n")], "code string, v string")
    got = {r.code: r.action for r in merge_actions(prev, snap, ["code"]).collect()}
    assert got == {"1": "keep", "2": "update", "3": "delete", "4": "insert", None: "keep"}


def test_csv_snapshot_round_trip(spark, scratch):
    # Made-up register cells with quotes, separators, accents, padding, empty text and NULL.
    rows = [("#1", 'Loja "Centro"; Sul', "São Paulo ", "", 1.5, dt.datetime(2012, 8, 19, 10, 30, 0, 123456)),
            ("#2", None, "  Rio", None, None, None),
            ("#3", "multi\nline", "x", "y", -2.0, dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, "retail_code string, name string, city string, chain string, area double,"
                                     " opened_at timestamp_ntz")
    folder = f"{scratch}/exports"
    write_csv_snapshot(df, folder, "store_register", dt.date(2025, 1, 1))
    write_csv_snapshot(df, folder, "store_register", dt.date(2025, 1, 1))
    assert len(os.listdir(folder)) == 1
    back = read_latest_csv(spark, folder, df.schema, source_col=None)
    assert sorted(back.collect()) == sorted(df.collect())


def test_latest_export_wins_and_empty_folder_is_skipped(spark, scratch):
    folder = f"{scratch}/sheets"
    old = spark.createDataFrame([("old", 1)], "`Nome (Loja)` string, `Valor-Total` int")
    new = spark.createDataFrame([("new", 2)], "`Nome (Loja)` string, `Valor-Total` int")
    write_csv_snapshot(new, folder, "register", dt.date(2025, 1, 2))
    write_csv_snapshot(old, folder, "register", dt.date(2024, 12, 31))
    df = read_latest_csv(spark, folder)
    assert df.columns == ["nome_loja", "valor_total", "source_file"]
    row = df.collect()[0]
    assert row.nome_loja == "new" and "2025-01-02" in row.source_file
    os.makedirs(f"{scratch}/empty")
    assert read_latest_csv(spark, f"{scratch}/empty") is None
    assert read_latest_csv(spark, f"{scratch}/absent") is None


def test_header_collisions_are_errors(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        clean_headers(df)
    assert clean_headers(df, hyphens=False).columns == ["a_b", "a-b"]


def test_sql_transform(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_transform(spark, "SELECT sum(x) AS s FROM {t}", t=df).collect()[0].s == 3
    with pytest.raises(ValueError):
        sql_transform(spark, "  ", t=df)


def test_overwrite_loses_nothing(spark, scratch):
    target = f"{scratch}/t"
    write_table(spark.createDataFrame([(1, "a")], "v int, k string"), target, "overwrite")
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([(1, "a", 2)], "v int, k string, new int"), target, "overwrite")
    with pytest.raises(Exception, match="cannot hold x9"):
        write_table(spark.createDataFrame([("x9", "a")], "v string, k string"), target, "append")


def test_two_loads_into_one_target(spark, scratch):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "code string, extra int")
    second = spark.createDataFrame([("b", 3)], "code string, extra int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for load in (lambda df, at: load_full(df, f"{scratch}/full", at),
                     lambda df, at: load_keyed(df, f"{scratch}/keyed", ["code"], ["extra"], at)):
            assert load(first.limit(0), L).count() == 0
            assert load(first, L).count() == 2
            # another year of loading leaves nothing of the year before
            assert [tuple(r) for r in load(second, L.replace(year=2026)).collect()] == [("b", 3, L.replace(year=2026))]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_an_export_of_several_files_is_read_whole(spark, scratch):
    # Made-up cells, one with a line break.
    df = spark.createDataFrame([(i, f"a\nb{i}") for i in range(35)], "n int, name string").repartition(5)
    write_csv_snapshot(df, f"{scratch}/x", "register", dt.date(2025, 1, 1))
    assert sorted(read_latest_csv(spark, f"{scratch}/x", df.schema, source_col=None).collect()) == sorted(df.collect())


def test_salon_export_loader_parses_money_and_keeps_repeats(spark, scratch):
    from tillbook.plans.loads import load_salon_export
    folder = f"{scratch}/export"
    os.makedirs(folder)
    # Made-up salon export rows: local notation, a dotted amount, junk, blanks, a repeated row and a NULL cell.
    files = {
        "day1.csv": "Store Code;Sale Code;Billed Amount;Commission;Discount\n"
                    "5001;1;1.234,56;10,00;0,00\n5001;1;1.234,56;10,00;0,00\n5003;2;-0,5;abc;R$ 10,00\n",
        "day2.csv": "Store Code;Sale Code;Billed Amount;Commission;Discount\n5003;\"3\nb\";12.50;;\"\"\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    out = load_salon_export(spark, folder, f"{scratch}/raw")
    assert out.columns == ["store_code", "sale_code", "billed_amount", "commission", "discount"]
    got = sorted((r.sale_code, r.billed_amount, r.commission, r.discount) for r in out.collect())
    assert got == [("1", Decimal("1234.56"), Decimal("10.00"), Decimal("0.00")),
                   ("1", Decimal("1234.56"), Decimal("10.00"), Decimal("0.00")),
                   ("2", Decimal("-0.50"), None, None),
                   ("3\nb", Decimal("1250.00"), None, None)]
