"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labels: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled ids, those with the smallest hashes; small enough to broadcast by that bound."""
    return F.broadcast(labels.orderBy(F.xxhash64(id_col), id_col).limit(rows))
