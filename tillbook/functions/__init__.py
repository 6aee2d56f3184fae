"""Column expressions: every business rule that works on one row at a time.

All of them are compositions of ``pyspark.sql.functions``, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from tillbook.functions.bands import age_band, frequency_band, recency_band, value_band
from tillbook.functions.codes import normalize_code, source_key, strip_hash
from tillbook.functions.dates import (
    age_years,
    day_after,
    iso_weekday,
    midnight,
    month_start,
    parse_timestamp_text,
)
from tillbook.functions.money import parse_local_decimal

__all__ = [
    "age_band",
    "age_years",
    "day_after",
    "frequency_band",
    "iso_weekday",
    "midnight",
    "month_start",
    "normalize_code",
    "parse_local_decimal",
    "parse_timestamp_text",
    "recency_band",
    "source_key",
    "strip_hash",
    "value_band",
]
