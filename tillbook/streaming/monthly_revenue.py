"""Retail revenue and cost per month and store, kept current while ticket headers stream in.

No watermark is set: a row that arrives years after its month still updates
that month, and no row is ever dropped for lateness.  The state is one row
per month and store, so it stays small however long the stream runs.  Each
micro-batch emits the complete result, which replaces the result table;
after a stop the query resumes from its checkpoint and a replayed batch
rewrites the same result, so no row is counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import month_start, normalize_code


def monthly_revenue(tickets: DataFrame, cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Revenue (net minus returns) and cost per month and normalised store of ticket headers.

    Works on a batch or a streaming DataFrame alike.
    """
    sales = tickets.filter(F.col("sold_at") >= F.lit(f"{cfg.ledger_start} 00:00:00").cast("timestamp_ntz"))
    return sales.groupBy(month_start("sold_at").alias("month"), normalize_code("store_code").alias("store_code")).agg(
        F.sum(F.col("net_amount") - F.col("return_amount")).cast("decimal(38,2)").alias("revenue"),
        F.sum("cost").cast("decimal(38,2)").alias("cogs"))


def run_monthly_revenue(spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str, result: str,
                        file_glob: str | None = None, files_per_batch: int | None = None,
                        cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Stream the ticket files of ``source_dir`` into the result table at ``result``.

    Processes every file not yet seen, in micro-batches of ``files_per_batch``
    files, and stops (``availableNow``).  Calling it again later resumes from
    ``checkpoint`` and reads only the files that arrived since.  Returns the
    result table.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = monthly_revenue(reader.parquet(source_dir), cfg)

    def replace_result(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(replace_result).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(result)
