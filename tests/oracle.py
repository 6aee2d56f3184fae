"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("store_register", "accounts", "tickets", "ticket_lines", "ticket_returns", "card_payments",
          "service_tickets", "shoppers", "products", "stock_levels", "inventory_counts", "payables", "registers",
          "previous_shoppers", "service_customers", "service_payments")
SQL_DIR = Path(__file__).resolve().parent.parent / "tillbook" / "plans"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = [c.lower() for c in rel.columns]
    want = [c.lower() for c in columns]
    assert got == want, f"column mismatch: sql {got} vs spark {want}"
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(duck_rows)
    only_s = [r for r in spark_rows if r not in b][:limit]
    only_d = [r for r in duck_rows if r not in a][:limit]
    return f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows\nonly spark: {only_s}\nonly sql: {only_d}"


def assert_same(df, con, sql: str) -> None:
    s = rows_of_spark(df)
    d = rows_of_duck(con, sql, df.columns)
    if s != d:
        raise AssertionError(diff(s, d))
