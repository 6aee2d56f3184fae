"""Loads of database snapshots into the raw layer, merged by key or replacing the whole table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.parts import read_note, read_parts, replace_parts
from tillbook.sources.sinks import LOAD_YEAR_COL, dedupe_snapshot, load_full_snapshot, with_load_time

#: Hash buckets of a keyed table.  More of them mean less to rewrite for few changes, but smaller files.
BUCKETS = 64


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw-layer table with its load time, however it is stored."""
    rows = read_parts(spark, path)
    if rows is not None:
        return with_load_time(rows, dt.datetime.fromisoformat(read_note(spark, path)))
    return spark.read.parquet(path).drop(LOAD_YEAR_COL)


def load_keyed_snapshot(snapshot: DataFrame, target: str, keys: Sequence[str], loaded_at: dt.datetime,
                        order: Sequence[str] | None = None, buckets: int = BUCKETS) -> bool:
    """Merge a keyed snapshot into the raw table at ``target`` so that it mirrors the snapshot.

    A missing key column is an error; an empty snapshot writes nothing.  The
    snapshot is deduplicated on the keys with a deterministic winner.  New keys are
    inserted, present ones replaced and absent ones deleted, so the table is then
    exactly that.  Rows are stored by a hash bucket of their key, and only
    buckets in which something changed are written.  The load time is kept once for
    the table; :func:`read_raw` adds it to each row.
    """
    merged = dedupe_snapshot(snapshot, keys, order)
    if snapshot.isEmpty():
        return False
    bucket = F.lpad(F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"), 4, "0")
    replace_parts(merged, target, bucket, note=loaded_at.isoformat())
    return True


def load_snapshot(snapshot: DataFrame, target: str, loaded_at: dt.datetime, keys: Sequence[str] = (),
                  order: Sequence[str] | None = None) -> bool:
    """Load a database snapshot: merged by ``keys`` when given, else replacing the whole table."""
    if keys:
        return load_keyed_snapshot(snapshot, target, keys, loaded_at, order)
    return load_full_snapshot(snapshot, target, loaded_at)
