"""Parsing of money written in Brazilian notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def parse_local_decimal(c: str | Column, dtype: DecimalType = MONEY) -> Column:
    """``1.234,56`` -> 1234.56: delete every dot, turn commas into dots, read the number.

    Text that is then not a number (``abc``, ``R$ 10,00``, blank) gives NULL,
    whatever ANSI mode says, because the cast is a ``try_cast``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.regexp_replace(c, r"\.", ""), ",", ".").try_cast(dtype)
