"""Ordered-range labels: ticket value, age, recency and frequency bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of ticket value bands 1-7; each band runs up to the next bound.
VALUE_BAND_STARTS = (0, 25, 50, 75, 100, 250, 500)
# Inclusive (low, high) ages of age bands 1-6; band 7 is above the last high.
AGE_BANDS = ((0, 18), (19, 25), (26, 35), (36, 45), (46, 55), (56, 65))
# Inclusive (low, high) days since the last purchase for recency bands 1-5.
RECENCY_BANDS = ((0, 30), (31, 60), (61, 120), (121, 180), (181, 365))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_band(c: str | Column) -> Column:
    """Band 1-7 of a ticket value; NULL for negative or NULL values."""
    c = _col(c)
    out = F.lit(None).cast("int")
    for band, start in enumerate(VALUE_BAND_STARTS, start=1):
        out = F.when(c >= start, F.lit(band)).otherwise(out)
    return out


def age_band(age: str | Column) -> Column:
    """Age band 1-7; 0 when the age is unknown or negative."""
    age = _col(age)
    out = F.when(age > AGE_BANDS[-1][1], F.lit(7)).otherwise(F.lit(0))
    for band, (low, high) in reversed(list(enumerate(AGE_BANDS, start=1))):
        out = F.when(age.between(low, high), F.lit(band)).otherwise(out)
    return out


def recency_band(days: str | Column) -> Column:
    """Recency band 1-5 by days since the last purchase; anything else is 6."""
    days = _col(days)
    out = F.lit(6)
    for band, (low, high) in reversed(list(enumerate(RECENCY_BANDS, start=1))):
        out = F.when(days.between(low, high), F.lit(band)).otherwise(out)
    return out


def frequency_band(n: str | Column) -> Column:
    """Counts 1-6 are bands 1-6, 7-9 band 7, 10-12 band 8, over 12 band 9, else 0."""
    n = _col(n)
    return (
        F.when(n.between(1, 6), n.cast("int"))
        .when(n.between(7, 9), F.lit(7))
        .when(n.between(10, 12), F.lit(8))
        .when(n > 12, F.lit(9))
        .otherwise(F.lit(0))
    )
