"""Unions by name over a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.conform import conform


def stack(frames: Sequence[DataFrame], schema: StructType | None = None) -> DataFrame:
    """UNION ALL; each branch is first cast to ``schema`` so types never widen by surprise."""
    if schema is not None:
        frames = [conform(f, schema) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_distinct(frames: Sequence[DataFrame], schema: StructType | None = None) -> DataFrame:
    """UNION with duplicates removed."""
    return stack(frames, schema).distinct()


def count_slices(tagged: DataFrame, names: Sequence[str], slice_col: str = "slice") -> DataFrame:
    """Row count per slice label plus a ``total`` row; every name appears, 0 when empty.

    One aggregation over the tagged rows (partial counts before the shuffle);
    only the handful of per-slice counts meet the label list.
    """
    counts = tagged.groupBy(slice_col).agg(F.count(F.lit(1)).alias("row_count"))
    labels = tagged.sparkSession.createDataFrame([(n,) for n in names], f"{slice_col} string")
    per_slice = labels.join(F.broadcast(counts), slice_col, "left").select(
        slice_col, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    total = per_slice.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("total").alias(slice_col), "row_count")
    return per_slice.unionByName(total)


def stack_slices(slices: Mapping[str, DataFrame], slice_col: str = "slice") -> tuple[DataFrame, DataFrame]:
    """Stack named period slices; also return per-slice and total row counts."""
    tagged = stack([df.withColumn(slice_col, F.lit(name)) for name, df in slices.items()])
    return tagged.drop(slice_col), count_slices(tagged, list(slices), slice_col)
