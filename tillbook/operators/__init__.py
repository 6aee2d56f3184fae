"""Reusable table operators: each takes and returns DataFrames."""

from tillbook.operators.conform import clean_headers, conform, fill_defaults, parse_local_decimals
from tillbook.operators.filters import filter_period, filter_trailing
from tillbook.operators.joins import (
    hot_keys,
    join_lines,
    lookup,
    map_codes,
    star_join,
    with_group_share,
)
from tillbook.operators.sets import stack, stack_slices, union_distinct
from tillbook.operators.windows import latest_per_key

__all__ = [
    "clean_headers",
    "conform",
    "fill_defaults",
    "filter_period",
    "filter_trailing",
    "hot_keys",
    "join_lines",
    "latest_per_key",
    "lookup",
    "map_codes",
    "parse_local_decimals",
    "stack",
    "stack_slices",
    "star_join",
    "union_distinct",
    "with_group_share",
]
