"""Top-1 per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row of each key by ``order``, ties broken by ``tiebreak``.

    ``order`` holds sort expressions such as ``F.col('t').desc_nulls_last()``.
    ``tiebreak`` defaults to every other column ascending with NULLs last, so
    the winner never depends on input order or partitioning.  The rank-1
    filter lets Spark plan a partial group limit before the shuffle, so a hot
    key sends at most one row per map task across the network.
    """
    key_names = {k for k in keys if isinstance(k, str)}
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in key_names]
    ordering = list(order) + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
