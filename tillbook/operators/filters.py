"""Date-range filters written so that Parquet min/max statistics can prune them.

Bounds are compared with the bare column (never a cast of it), so the
predicate reaches the scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_after, midnight


def filter_period(df: DataFrame, col: str, start: dt.date | None, end: dt.date | None = None) -> DataFrame:
    """Keep rows whose date of ``col`` lies in ``[start, end]``, whole days; open ends allowed."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= midnight(start))
    if end is not None:
        cond = cond & (F.col(col) < day_after(end))
    return df.filter(cond)


def trailing_start(as_of: dt.date, months: int, inclusive: bool) -> dt.date:
    """First day kept by a trailing window of ``months`` ending at ``as_of``."""
    year, month = divmod(as_of.month - 1 - months, 12)
    year += as_of.year
    month += 1
    day = as_of.day
    while True:
        try:
            start = dt.date(year, month, day)
            break
        except ValueError:
            day -= 1
    return start if inclusive else start + dt.timedelta(days=1)


def filter_trailing(df: DataFrame, col: str, as_of: dt.date, months: int, inclusive: bool) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``months`` (strictly after unless ``inclusive``).

    There is no upper bound: rows dated after ``as_of`` stay.
    """
    return filter_period(df, col, trailing_start(as_of, months, inclusive))
