"""The stored retail ledger: kept by month, brought up to date by replacing the months that changed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT, RetailConfig
from tillbook.functions import month_start
from tillbook.operators import filter_period
from tillbook.plans.ledger import retail_ledger
from tillbook.sources.parts import PART, changed_parts, part_digests, read_parts, replace_parts


def _month(time: str) -> Column:
    return month_start(time).cast("string")


def _of_months(table: DataFrame, time: str, months: list[str]) -> DataFrame:
    """The rows of some months; the scan is told the first and the last."""
    first, last = (F.lit(month).cast("date") for month in (months[0], months[-1]))
    bounds = (F.col(time) >= first.cast("timestamp_ntz")) & (F.col(time) < F.add_months(last, 1).cast("timestamp_ntz"))
    return table.where(bounds & _month(time).isin(months))


@contextmanager
def _computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows that are compared and then stored on the executors' disks in between, so their tables aren't read again."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def refresh_ledger(tickets: DataFrame, ticket_lines: DataFrame, ticket_returns: DataFrame, target: str,
                   cfg: RetailConfig = DEFAULT) -> DataFrame:
    """Bring the retail ledger stored at ``target`` up to date with the ticket tables.

    A line belongs to a ticket of its own day, so a month of the ledger follows
    from the same month of the three tables.  Digests of their months, kept in
    ``<target>_inputs``, tell which months have new, changed or missing rows; only
    those are built again, and only those whose ledger rows then differ are
    written.  The digests are stored last, so a run after a stop starts from the same months.

    Returns one row per month: month, row_count, net_total, and whether this run replaced it.
    """
    spark = tickets.sparkSession
    tables = {"sold_at": filter_period(tickets, "sold_at", cfg.ledger_start, None),
              "line_at": filter_period(ticket_lines, "line_at", cfg.ledger_start, cfg.as_of),
              "returned": filter_period(ticket_returns, "line_at", cfg.ledger_start, None).withColumnRenamed("line_at", "returned")}
    digests = None
    for time, table in tables.items():
        own = part_digests(table, F.concat(F.lit(f"{time} "), _month(time)))
        digests = own if digests is None else digests.union(own)
    month = F.col("month").cast("string")
    with _computed_once(digests):
        before = read_parts(spark, f"{target}_inputs")
        if before is None or read_parts(spark, target) is None:
            replaced = replace_parts(retail_ledger(tickets, ticket_lines, ticket_returns, cfg), target, month)
            touched = True
        elif touched := sorted({name.split(" ")[1] for name in changed_parts(before, digests)}):
            with _computed_once(retail_ledger(*(_of_months(table, time, touched) for table, time in (
                    (tickets, "sold_at"), (ticket_lines, "line_at"), (ticket_returns, "line_at"))), cfg)) as rows:
                replaced = replace_parts(rows, target, month, within=touched)
        else:
            replaced = []
        if touched:
            replace_parts(digests.withColumnRenamed(PART, "input"), f"{target}_inputs", F.split("input", " ")[0])
    ledger = read_parts(spark, target)
    return ledger.groupBy("month").agg(F.count("*").alias("row_count"), F.sum("net_total").cast("decimal(38,2)").alias("net_total")) \
        .withColumn("replaced", month.isin(replaced))
