"""Scans and sinks: Parquet tables, CSV exports, JDBC and the raw-layer writers."""

from tillbook.sources.csv import read_csv_folder, read_latest_csv, with_source_file, write_csv_snapshot
from tillbook.sources.jdbc import read_jdbc
from tillbook.sources.merges import load_keyed_snapshot, load_snapshot, read_raw
from tillbook.sources.sinks import (
    create_table,
    load_full_snapshot,
    merge_actions,
    with_load_time,
    write_stage,
    write_table,
)
from tillbook.sources.tables import read_table, read_tables, sql_transform, table_path, write_bucketed

__all__ = [
    "create_table",
    "load_full_snapshot",
    "load_keyed_snapshot",
    "load_snapshot",
    "merge_actions",
    "read_csv_folder",
    "read_jdbc",
    "read_latest_csv",
    "read_raw",
    "read_table",
    "read_tables",
    "sql_transform",
    "table_path",
    "with_load_time",
    "with_source_file",
    "write_bucketed",
    "write_csv_snapshot",
    "write_stage",
    "write_table",
]
