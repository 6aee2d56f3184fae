"""Semicolon-separated text exports: folder scans, newest-snapshot pick and dated writes.

Snapshots are written with doubled quotes inside quoted cells, and read back
with the same convention (quote and escape are both ``"``), so a cell that
holds a quote and a ``;`` survives the round trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.conform import clean_headers, conform
from tillbook.sources.sinks import NO_TABLE

TEXT_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Readers take a NULL only from an unquoted empty cell: a cell written as ""
# stays an empty string.  The sentinel below never occurs in text exports.
# A quoted cell can hold line breaks.
READ_OPTIONS = {**TEXT_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}
CSV_GLOB = "*.[cC][sS][vV]"
#: A part file inside an export folder; the group is the folder.
PART_FILE = r"(?i)(\.csv)/[^/]*$"


def read_csv_folder(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read every file of a folder: a header row, ``sep`` between cells, every column text."""
    return spark.read.options(**{**READ_OPTIONS, "sep": sep}).csv(path)


def latest_csv_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the ``.csv`` export (any letter case) that sorts last under ``folder``, or None.

    An export is one file, or a folder of that name with all its part files.
    Files are listed by a ``binaryFile`` scan that selects only the path, so
    no file content is read; only the one winning path reaches the driver.
    """
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", CSV_GLOB)
                   .option("recursiveFileLookup", "true").load(folder).select("path"))
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise
    row = listing.agg(F.max(F.regexp_replace("path", PART_FILE, "$1")).alias("path")).first()
    return None if row is None else row["path"]


def with_source_file(df: DataFrame, col: str = "source_file") -> DataFrame:
    """Record the file each row came from; call it directly on a file scan."""
    return df.withColumn(col, F.col("_metadata.file_path"))


def read_latest_csv(spark: SparkSession, folder: str, schema: StructType | None = None,
                    source_col: str | None = "source_file", hyphens: bool = True) -> DataFrame | None:
    """Read the newest dated export of ``folder``; None when the folder has none.

    Column names are cleaned (lower case, ``_`` for spaces and hyphens,
    ``.()`` dropped).  With ``schema`` every cell is read as text and cast by
    name to it; without, Spark infers the types.
    """
    path = latest_csv_path(spark, folder)
    if path is None:
        return None
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    raw = reader.csv(path)
    if source_col:
        raw = with_source_file(raw, source_col)
    df = clean_headers(raw, hyphens=hyphens)
    if schema is not None:
        fields = list(schema.fields)
        if source_col:
            fields.append(StructType().add(source_col, "string").fields[0])
        df = conform(df, StructType(fields))
    return df


def snapshot_path(folder: str, name: str, as_of: dt.date) -> str:
    return f"{folder.rstrip('/')}/{name}_{as_of:%Y-%m-%d}.csv"


def write_csv_snapshot(df: DataFrame, folder: str, name: str, as_of: dt.date) -> str:
    """Write ``df`` as the dated export ``<folder>/<name>_<yyyy-MM-dd>.csv``.

    UTF-8, ``;`` separator, a header row, quotes only where a cell needs
    them, a quote inside a cell doubled, white space kept.  The export is a
    folder with one file per partition, each with the header row.  Writing
    again for the same day replaces that export.
    """
    path = snapshot_path(folder, name, as_of)
    (df.write.mode("overwrite").options(**TEXT_OPTIONS)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path
