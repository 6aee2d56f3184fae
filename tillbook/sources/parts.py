"""Tables kept in parts, of which a load replaces only those whose rows changed.

A part is a partition folder: a month of a ledger, or a hash bucket of a
register's keys.  Each part is compared by its number of rows and two sums of
row hashes, so repeated rows count and order doesn't.  Files of unchanged parts are
left as they are.  A load that stops midway can leave some parts new and others
old; running it again replaces the rest.

Spark cannot replace a partition by nothing, so a part that lost all its rows
keeps one marked row, which readers skip.  Another marked row holds a note on the
whole table, such as the time of its last load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.sinks import fit_schema, table_schema

PART, MARK, NOTE = "part", "part_mark", "note"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    schema = table_schema(spark, path)
    if schema is None or PART not in schema.names or MARK not in schema.names:
        return None
    schema[PART].dataType = schema[MARK].dataType  # text, whatever the folder names look like
    return spark.read.schema(schema).parquet(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table kept in parts, or None when there is none yet."""
    stored = _stored(spark, path)
    return None if stored is None else stored.where(F.col(MARK).isNull()).drop(PART, MARK)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The note that the last load left."""
    stored = _stored(spark, path)
    found = None if stored is None else stored.where(F.col(PART) == NOTE).select(MARK).first()
    return found and found[0]


def part_digests(rows: DataFrame, part: str | Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Per part its number of rows and a digest of them: (part, row_count, digest)."""
    columns = list(columns or [c for c in rows.columns if c not in (PART, MARK)])
    # a row hash skips NULLs, so their places are hashed too
    row = F.xxhash64(*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]))
    sums = [F.sum(h.cast("decimal(20, 0)")).cast("string") for h in (row, F.xxhash64(row, F.lit(1)))]
    part = F.col(part) if isinstance(part, str) else part
    return rows.groupBy(part.alias(PART)).agg(F.count("*").alias("row_count"), F.concat_ws("/", *sums).alias("digest"))


def changed_parts(old: DataFrame, new: DataFrame) -> dict[str, bool]:
    """Parts whose digests differ, and whether each still has rows.  The driver gets one row per changed part."""
    both = old.toDF(PART, "old_count", "old_digest").join(new, PART, "full_outer")
    same = F.col("old_count").eqNullSafe(F.col("row_count")) & F.col("old_digest").eqNullSafe(F.col("digest"))
    return {r[PART]: r.row_count is not None for r in both.where(~same).select(PART, "row_count").collect()}


def replace_parts(rows: DataFrame, path: str, part: Column, within: Sequence[str] | None = None, note: str | None = None) -> list[str]:
    """Make the table at ``path`` hold exactly ``rows``, and return the parts that were replaced.

    ``part`` gives each row's part as text, never NULL.  With ``within``, only those parts are
    compared and replaced, and ``rows`` holds no others.  A new table computes ``rows`` once.  For a
    stored one they are computed twice, and only changed parts of them the second time.
    """
    spark = rows.sparkSession
    stored, columns = _stored(spark, path), rows.columns
    if stored is not None:
        rows = fit_schema(rows, [f for f in stored.schema if f.name not in (PART, MARK)])
    rows = rows.withColumns({PART: part, MARK: F.lit(None).cast("string")})
    marks = [(NOTE, note)] if note is not None else []
    replaced, mode = [], "static"
    if stored is not None:
        old = stored.where(F.col(MARK).isNull())
        old = old if within is None else old.where(F.col(PART).isin(list(within)))
        changed = changed_parts(part_digests(old, PART, columns), part_digests(rows, PART, columns))
        replaced, mode = list(changed), "dynamic"
        marks += [(name, "empty") for name, filled in changed.items() if not filled]
        rows = rows.where(F.col(PART).isin(replaced))
    if replaced or marks or stored is None:
        marked = spark.createDataFrame(marks, f"{PART} string, {MARK} string")
        # small parts share a task, and a large one is split between several
        rows.hint("rebalance", PART).unionByName(marked, allowMissingColumns=True).write.mode("overwrite") \
            .option("partitionOverwriteMode", mode).partitionBy(PART).parquet(path)
    if stored is None and (new := _stored(spark, path)) is not None:
        replaced = [r[0] for r in new.where(F.col(MARK).isNull()).select(PART).distinct().collect()]
    return sorted(replaced)
