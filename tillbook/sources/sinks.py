"""Raw-layer writers: full-snapshot loads, keyed snapshot merges and plain table writes.

Tables are Parquet folders addressed by path.  There is no transactional
table format here, so a replace is not atomic: a reader that runs during a
write can see a partial table.  Every writer is idempotent instead: running
it again with the same input, also after a stop midway, leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.operators.windows import latest_per_key

LOAD_COL = "loaded_at"
LOAD_YEAR_COL = "loaded_year"
WRITE_MODES = ("overwrite", "append", "replace")
#: What Spark reports for a missing path and for a folder without data.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def with_load_time(df: DataFrame, at: dt.datetime, col: str = LOAD_COL) -> DataFrame:
    """Stamp every row with one load time (a timestamp without time zone)."""
    return df.withColumn(col, F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))


def table_schema(spark: SparkSession, path: str) -> StructType | None:
    """Schema of the table stored at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise


def create_table(df: DataFrame, path: str, partition_by: Sequence[str | Column] = ()) -> None:
    """Create the table at ``path`` from ``df``; a partition expression becomes its own column."""
    writer_df, names = _partitioned(df, partition_by)
    writer = writer_df.write.mode("errorifexists")
    if names:
        writer = writer.partitionBy(*names)
    writer.parquet(path)


def _partitioned(df: DataFrame, partition_by: Sequence[str | Column]) -> tuple[DataFrame, list[str]]:
    names = []
    for i, p in enumerate(partition_by):
        if isinstance(p, str):
            names.append(p)
        else:
            name = LOAD_YEAR_COL if i == 0 else f"__part{i}"
            df = df.withColumn(name, p)
            names.append(name)
    return df, names


def fit_schema(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast ``df`` by name to exactly these fields, losing nothing.

    A missing or an additional column is an error here, and a value that its
    type cannot hold is one when the rows are read.
    """
    names = [f.name for f in fields]
    missing, extra = [n for n in names if n not in df.columns], [c for c in df.columns if c not in names]
    if missing or extra:
        raise ValueError(f"the data lacks the table's columns {missing} and has others {extra}; use mode 'replace' to change the schema")

    def exact(f: StructField) -> Column:
        value = F.col(f.name)
        if df.schema[f.name].dataType == f.dataType:
            return value
        cast = value.try_cast(f.dataType)
        refuse = F.raise_error(F.concat(F.lit(f"column {f.name} cannot hold "), value.cast("string"))).cast(f.dataType)
        return F.when(value.isNotNull() & cast.isNull(), refuse).otherwise(cast).alias(f.name)

    return df.select(*(exact(f) for f in fields))


def write_table(df: DataFrame, path: str, mode: str, partition_by: Sequence[str | Column] = ()) -> None:
    """Write ``df`` to the table at ``path``.

    ``overwrite`` replaces all rows and keeps the table's schema, ``append``
    adds rows; both take data of exactly the table's columns (see
    :func:`fit_schema`).  ``replace`` replaces rows and schema.  A missing
    table is created, partitioned by ``partition_by``.  Other modes are errors.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    existing = table_schema(df.sparkSession, path)
    if existing is not None and mode != "replace":
        df = fit_schema(df, [f for f in existing.fields if f.name != LOAD_YEAR_COL and not f.name.startswith("__part")])
    writer_df, names = _partitioned(df, partition_by)
    # Static: partitions that the new rows don't touch go as well.
    writer = writer_df.write.mode("append" if mode == "append" else "overwrite").option("partitionOverwriteMode", "static")
    if names:
        writer = writer.partitionBy(*names)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, slices: Mapping[str, Column]) -> dict[str, int]:
    """Write a new table at ``path`` and return how many rows meet each condition, counted in the same pass."""
    seen = Observation()
    df.observe(seen, *[F.count_if(rows).alias(name) for name, rows in slices.items()]).write.mode("errorifexists").parquet(path)
    return seen.get


def _require_columns(df: DataFrame, keys: Sequence[str]) -> None:
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are missing from the snapshot")


def dedupe_snapshot(snapshot: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order`` (default all other columns), ascending, NULLs last.

    NULL key values group together.
    """
    _require_columns(snapshot, keys)
    tiebreak = list(order) if order is not None else [c for c in snapshot.columns if c not in keys]
    return latest_per_key(snapshot, list(keys), [], tiebreak)


def merge_actions(previous: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                  compare: Sequence[str] | None = None) -> DataFrame:
    """Per key, what merging ``snapshot`` into ``previous`` does: insert, update, delete or keep.

    Keys are compared as stored, NULLs equal to each other (null-safe
    equality).  ``update`` means some compared column differs; ``keep`` means
    all are equal.  One full outer join on the keys; both sides shuffle once.
    Returns the keys, the action, and the old and new rows as structs.
    """
    compare = list(compare) if compare is not None else [c for c in snapshot.columns if c not in keys]
    old = previous.select(*[F.col(k).alias(f"__o_{k}") for k in keys],
                          F.struct(*[F.col(c) for c in compare]).alias("old_row"))
    new = snapshot.select(*[F.col(k).alias(f"__n_{k}") for k in keys],
                          F.struct(*[F.col(c) for c in compare]).alias("new_row"))
    cond = [F.col(f"__o_{k}").eqNullSafe(F.col(f"__n_{k}")) for k in keys]
    joined = old.join(new, cond, "full_outer")
    in_old = F.col("old_row").isNotNull()
    in_new = F.col("new_row").isNotNull()
    action = (F.when(in_old & ~in_new, "delete").when(~in_old & in_new, "insert")
              .when(F.col("old_row").eqNullSafe(F.col("new_row")), "keep").otherwise("update"))
    return joined.select(
        *[F.when(in_new, F.col(f"__n_{k}")).otherwise(F.col(f"__o_{k}")).alias(k) for k in keys],
        action.alias("action"), "old_row", "new_row")


def load_full_snapshot(snapshot: DataFrame, target: str, loaded_at: dt.datetime) -> bool:
    """Replace the raw table at ``target`` with ``snapshot``, stamped with ``loaded_at``.

    Repeated rows stay; nothing is cast or trimmed.  A missing table is
    created partitioned by the year of the load time.  An empty snapshot
    writes nothing and returns False.
    """
    if snapshot.isEmpty():
        return False
    staged = with_load_time(snapshot, loaded_at)
    write_table(staged, target, "overwrite", partition_by=[F.year(LOAD_COL)])
    return True


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to ``path`` and return it read back.

    The read-back plan starts at the written files: its lineage is cut, and
    Catalyst sizes it from the files, so a small dimension derived from a
    large fact is then known to be small and can be broadcast.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
