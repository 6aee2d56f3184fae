"""Parallel reads of a database table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partitioning: Mapping[str, object] | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table over JDBC.

    ``partitioning`` (``column``, ``lower``, ``upper``, ``num_partitions``)
    splits the read into range queries that run in parallel on the
    executors; without it one task reads the table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitioning:
        reader = (reader.option("partitionColumn", partitioning["column"])
                  .option("lowerBound", str(partitioning["lower"]))
                  .option("upperBound", str(partitioning["upper"]))
                  .option("numPartitions", str(partitioning["num_partitions"])))
    return reader.load()
