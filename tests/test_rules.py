"""Boundary cases of the row-level business rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.config import RetailConfig
from tillbook.functions import (
    age_band,
    age_years,
    frequency_band,
    iso_weekday,
    normalize_code,
    parse_local_decimal,
    parse_timestamp_text,
    recency_band,
    source_key,
    strip_hash,
    value_band,
)
from tillbook.plans.calendar import calendar_attributes


def col_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_value_band_bounds(spark):
    values = [Decimal(v) if v is not None else None for v in ("-0.01", "0", "24.99", "25", "499.99", "500", None)]
    assert col_values(spark, values, "decimal(18,2)", value_band) == [None, 1, 1, 2, 6, 7, None]


def test_recency_bands(spark):
    days = [None, -1, 0, 30, 31, 60, 61, 120, 121, 180, 181, 365, 366]
    assert col_values(spark, days, "int", recency_band) == [6, 6, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6]


def test_frequency_bands(spark):
    counts = [None, 0, 1, 6, 7, 9, 10, 12, 13]
    assert col_values(spark, counts, "bigint", frequency_band) == [0, 0, 1, 6, 7, 7, 8, 8, 9]


def test_age_bands(spark):
    ages = [None, -1, 0, 18, 19, 25, 26, 35, 36, 45, 46, 55, 56, 65, 66]
    assert col_values(spark, ages, "int", age_band) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7]


def test_age_truncates_or_floors(spark):
    born = [dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 2), dt.datetime(2025, 6, 1), None]
    as_of = dt.date(2025, 1, 1)
    assert col_values(spark, born, "timestamp_ntz", lambda c: age_years(c, as_of)) == [25, 24, 0, None]
    assert col_values(spark, born, "timestamp_ntz", lambda c: age_years(c, as_of, floor=True)) == [25, 24, -1, None]


def test_local_decimal_parsing(spark):
    texts = ["1.234,56", "-0,5", "12.50", "abc", "R$ 10,00", "", None, "1234.56"]
    got = col_values(spark, texts, "string", parse_local_decimal)
    assert got == [Decimal("1234.56"), Decimal("-0.50"), Decimal("1250.00"), None, None, None, None,
                   Decimal("123456.00")]


def test_timestamp_text_parsing(spark):
    texts = ["2024-05-13 16:25:21", "31/02/2023 10:00", "", "n/d", None, "2023-02-30 10:00:00",
             "2024-5-13 16:25:21"]
    got = col_values(spark, texts, "string", parse_timestamp_text)
    assert got == [dt.datetime(2024, 5, 13, 16, 25, 21), None, None, None, None, None, None]


def test_codes_and_keys(spark):
    assert col_values(spark, ["ab ", " ab", None], "string", normalize_code) == ["AB", " AB", None]
    assert col_values(spark, [" ab ", None], "string", lambda c: normalize_code(c, both_ends=True)) == ["AB", None]
    assert col_values(spark, ["#12", "12", "##1"], "string", strip_hash) == ["12", "12", "#1"]
    assert col_values(spark, ["7", None], "string", lambda c: source_key("RETAIL", c)) == ["RETAIL||7", None]


def test_weekday_monday_is_one(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 7)]
    assert col_values(spark, days, "date", iso_weekday) == [1, 7]


def test_calendar_flags_follow_as_of(spark):
    cfg = RetailConfig(as_of=dt.date(2025, 1, 7))
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 6),), (dt.date(2024, 1, 8),)], "date date")
    got = {r["date"]: r for r in df.select("date", *(c.alias(n) for n, c in calendar_attributes("date", cfg).items())).collect()}
    r = got[dt.date(2024, 1, 7)]
    assert (r.weekday, r.prior_year_date, r.ytd, r.ytt) == (7, dt.date(2023, 1, 8), False, True)
    assert (got[dt.date(2024, 1, 6)].ytd, got[dt.date(2024, 1, 8)].ytt) == (True, False)


def test_timestamp_text_ignores_the_session_time_zone(spark):
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 2018-11-04 00:30 does not exist on São Paulo clocks (daylight saving began at midnight).
        got = col_values(spark, ["2018-11-04 00:30:00"], "string", parse_timestamp_text)
        assert got == [dt.datetime(2018, 11, 4, 0, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
