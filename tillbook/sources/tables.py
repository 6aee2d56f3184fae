"""Reading named tables from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import input_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Scan the named Parquet tables of ``data_dir``; nothing is read until an action.

    Tables with a declared schema are read with it, which skips schema
    inference; others are inferred from the files.
    """
    out = {}
    for n in names:
        schema = input_schema(n)
        reader = spark.read if schema is None else spark.read.schema(schema)
        out[n] = reader.parquet(table_path(data_dir, n))
    return out


def read_table(spark: SparkSession, name: str, layers: Sequence[str]) -> DataFrame:
    """Scan ``name`` from the first catalog database in ``layers`` that has it.

    ``layers`` lists databases from most refined to rawest.  A table found in
    none of them is an error.
    """
    for layer in layers:
        qualified = f"{layer}.{name}"
        if spark.catalog.tableExists(qualified):
            return spark.table(qualified)
    raise LookupError(f"table {name!r} is in none of the layers {list(layers)}")


def write_bucketed(df: DataFrame, name: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store ``df`` as a new catalog table in buckets sorted by ``keys``, and return it.

    Tables with equally many buckets of the same keys join on them without a shuffle.
    """
    df.write.option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)


def sql_transform(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Apply a user's SQL text to DataFrames bound by name; empty text is an error."""
    if not sql or not sql.strip():
        raise ValueError("SQL text is empty")
    return spark.sql(sql, **tables)
