"""Code cleaning and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\x0c\r\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: str | Column, both_ends: bool = False) -> Column:
    """Upper-case a code and drop trailing white space (both ends for stock codes)."""
    c = _col(c)
    return F.upper(F.btrim(c, F.lit(WHITE_SPACE)) if both_ends else F.rtrim(c, F.lit(WHITE_SPACE)))


def strip_hash(c: str | Column) -> Column:
    """Drop one leading ``#`` from a register store code."""
    return F.regexp_replace(_col(c), r"^#", "")


def source_key(tag: str, c: str | Column) -> Column:
    """``<tag>||<code>``; NULL when the code is NULL, whatever the source."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit(f"{tag}||"), c))
