"""Keys that tell the rows of a documents table apart, whatever their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """A hash of id and text, never null: rows without an id or with a repeated one differ if their texts do."""
    return F.xxhash64(F.col(id_col), F.col(text_col))
