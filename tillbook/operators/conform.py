"""Projection to a declared schema, header cleaning and default filling."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook.functions.money import parse_local_decimal


def conform(df: DataFrame, schema: StructType, rename: Mapping[str, str] | None = None,
            defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select, rename and cast ``df`` into ``schema`` in one projection.

    ``rename`` maps output names to source columns or Column expressions.
    A field absent from both ``df`` and ``rename`` takes its value from
    ``defaults`` (a literal or Column) or becomes a typed NULL.  Casts are
    ``try_cast`` so malformed text becomes NULL whatever the ANSI setting.
    """
    rename = dict(rename or {})
    defaults = dict(defaults or {})
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = rename.get(field.name)
        if isinstance(src, Column):
            expr = src
        elif isinstance(src, str):
            expr = F.col(src)
        elif field.name.lower() in have:
            expr = F.col(have[field.name.lower()])
        elif field.name in defaults:
            value = defaults[field.name]
            expr = value if isinstance(value, Column) else F.lit(value)
        else:
            expr = F.lit(None)
        cols.append(expr.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def clean_headers(df: DataFrame, hyphens: bool = True) -> DataFrame:
    """Lower-case column names, turn spaces (and hyphens) into ``_``, drop ``.()``.

    Accents stay.  Two names that clean to the same text are an error.
    """
    names = []
    for name in df.columns:
        clean = name.lower().replace(" ", "_")
        if hyphens:
            clean = clean.replace("-", "_")
        clean = re.sub(r"[.()]", "", clean)
        names.append(clean)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after cleaning: {dupes}")
    return df.toDF(*names)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], blanks: bool = False) -> DataFrame:
    """Replace NULL (and, with ``blanks``, empty or all-space text) by a default."""
    types = dict(df.dtypes)
    out = {}
    for name, value in defaults.items():
        c = F.col(name)
        missing = c.isNull()
        if blanks and types[name] == StringType().simpleString():
            missing = missing | (F.trim(c) == "")
        out[name] = F.when(missing, F.lit(value)).otherwise(c)
    return df.withColumns(out)


def parse_local_decimals(df: DataFrame, cols) -> DataFrame:
    """Parse the named text columns written as ``1.234,56`` into decimal(18,2); absent columns are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_local_decimal(c) for c in present})
