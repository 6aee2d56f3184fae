"""Membership filters of fixed size: one bit per hash, however many hashes there are.

The driver gathers a filter (8 MB by default) and hands it to every task.
A filter lets all its members through and a few others, so whatever uses it
must be right for those others too; past some hundred million members it
lets most through and only saves less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26
#: The lowest bits of a hash may carry marks of their own and don't choose its place.
SKIPPED_BITS = 4


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter of all values of a long column; nulls are ignored."""
    bit = F.shiftrightunsigned(column, SKIPPED_BITS).bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmaps count from 1
    parts = hashes.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def passes(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in the filter ``found``."""
    bit = hashes.view(np.uint64) >> np.uint64(SKIPPED_BITS) & np.uint64(FILTER_BITS - 1)
    return found[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
