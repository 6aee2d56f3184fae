"""Raw-layer load jobs: database snapshots, the salon text export and the spreadsheet exports.

Each job takes its input DataFrame or folder and a target table path, writes
the table and returns it read back.  Any failure raises; no job reports
success after an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators import clean_headers, parse_local_decimals
from tillbook.sources import (
    load_full_snapshot,
    load_keyed_snapshot,
    read_csv_folder,
    read_latest_csv,
    read_raw,
    write_csv_snapshot,
    write_table,
)
from tillbook.sources.sinks import table_schema, with_load_time

# Money columns of the salon export, written in local notation (1.234,56).
SALON_MONEY_COLUMNS = ("billed_amount", "commission", "discount")

# Keys of the snapshots loaded by merge, and the order that picks the kept row of a repeated key.
KEYED_SNAPSHOTS = {
    "shoppers": (("code",), ("name", "sex", "city", "state", "country", "phone_area", "phone", "mobile_area",
                             "mobile", "email", "type_code", "signup_store", "signed_up_at", "born_at")),
    "products": (("code",), ("name", "category", "subcategory", "collection", "supplier_code", "brand", "line",
                             "buyer_code", "barcode", "last_cost")),
    "stock_levels": (("store_code", "product_code", "warehouse_code"),
                     ("qty", "last_cost", "last_issue_at", "last_receipt_at", "first_receipt_at")),
    "inventory_counts": (("store_group", "product_class", "product_code", "counted_at"),
                         ("store_group", "product_class", "product_code", "counted_at")),
}


def _loaded(snapshot: DataFrame, target: str, loaded_at: dt.datetime) -> DataFrame:
    """The raw table, or no rows when an empty snapshot met no earlier table."""
    if table_schema(snapshot.sparkSession, target) is None:
        return with_load_time(snapshot.limit(0), loaded_at)
    return read_raw(snapshot.sparkSession, target)


def load_full(snapshot: DataFrame, target: str, loaded_at: dt.datetime) -> DataFrame:
    """Replace the raw table with a keyless snapshot; an empty snapshot leaves the table as it was."""
    load_full_snapshot(snapshot, target, loaded_at)
    return _loaded(snapshot, target, loaded_at)


def load_keyed(snapshot: DataFrame, target: str, keys: Sequence[str], order: Sequence[str],
               loaded_at: dt.datetime) -> DataFrame:
    """Merge a keyed snapshot into the raw table so that it mirrors the deduplicated snapshot."""
    load_keyed_snapshot(snapshot, target, keys, loaded_at, order)
    return _loaded(snapshot, target, loaded_at)


def load_salon_export(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load every export file of ``folder`` (all cells text), parse the money columns, replace the table."""
    raw = clean_headers(read_csv_folder(spark, folder), hyphens=False)
    parsed = parse_local_decimals(raw, SALON_MONEY_COLUMNS)
    write_table(parsed, target, "replace")
    return spark.read.parquet(target)


def load_spreadsheet(spark: SparkSession, folder: str, target: str,
                     schema: StructType | None = None) -> DataFrame | None:
    """Load the newest dated export of ``folder`` with its source file; None when there is none.

    The table and its schema are replaced.
    """
    df = read_latest_csv(spark, folder, schema)
    if df is None:
        return None
    write_table(df, target, "replace")
    return spark.read.parquet(target)


def export_snapshot(df: DataFrame, folder: str, name: str, as_of: dt.date) -> DataFrame:
    """Write ``df`` as a dated export and return it read back through the spreadsheet loader."""
    write_csv_snapshot(df, folder, name, as_of)
    back = read_latest_csv(df.sparkSession, folder, df.schema, source_col=None)
    if back is None:
        raise RuntimeError(f"the export written to {folder} cannot be found")
    return back


def publish_copy(df: DataFrame, target: str) -> DataFrame:
    """Publish an unchanged copy of ``df``, replacing the previous copy."""
    write_table(df, target, "replace")
    return df.sparkSession.read.parquet(target)

