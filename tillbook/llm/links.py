"""Links between similar items without all pairs: help for joins that only need to know which items connect.

Items that share a key are compared inside one task.  There the search goes on
from items already linked and never compares two of them again, so a key
with ``n`` items gives at most ``n - 1`` links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sorted rows are handed on in parts of about this size; only a single longer run makes a part longer.
PART_BYTES = 12 << 20


def whole_runs(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first column, in parts that never split a run of equal values."""
    held, held_bytes = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        held_bytes += batch.nbytes
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        if held_bytes < size or keys[0] == keys[-1]:
            continue
        cut = int(np.searchsorted(keys, keys[-1]))  # the last run may go on in the next batch
        held[-1] = batch.slice(0, cut)
        yield pa.concat_batches(held)
        held, held_bytes = [batch.slice(cut)], batch.nbytes * (len(batch) - cut) // len(batch)
    if held:
        yield pa.concat_batches(held)


def run_links(keys: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows that connect what all ``near`` pairs of one key connect.

    Rows are sorted by key.  In each round every run compares one row, linked ones
    first, with those that nothing is linked to yet.  ``near`` tells for two
    arrays of row numbers which of them are similar.
    """
    low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows, free, waiting = np.arange(len(keys)), np.ones(len(keys), bool), np.zeros(len(keys), bool)
    while len(rows):
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(keys))))
        pivot = (np.minimum.reduceat(np.arange(len(keys)) + len(keys) * ~waiting, begins) % len(keys))[run]
        free[pivot] = waiting[pivot] = False
        at = np.flatnonzero(free)
        at = at[near(rows[pivot[at]], rows[at])]
        low.append(rows[pivot[at]])
        high.append(rows[at])
        free[at], waiting[at] = False, True
        keep = (np.add.reduceat(free.astype(np.int64), begins) > 0)[run] & (free | waiting)
        keys, rows, free, waiting = (x[keep] for x in (keys, rows, free, waiting))
    return np.concatenate(low), np.concatenate(high)


def marked_links(keys: np.ndarray, items: np.ndarray, marks: np.ndarray, limits: np.ndarray | int) -> pa.RecordBatch:
    """Links between items whose 64-bit marks differ in at most ``limits`` bits, for rows sorted by key."""
    same = keys[1:] == keys[:-1]
    shared = np.append(same, False) | np.append(False, same)
    keys, items, marks = keys[shared], items[shared], marks[shared].view(np.uint64)
    limits = np.broadcast_to(limits, len(shared))[shared]
    low, high = run_links(keys, lambda a, b: np.bitwise_count(marks[a] ^ marks[b]) <= limits[b])
    return distinct_links(items[low], items[high])


def distinct_links(low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Links as rows (a, b) with a < b, each once."""
    pairs = np.sort(np.stack([low, high], 1).view(np.int64), axis=1)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def family_cells(members: DataFrame, item: str, family: str, weight: str, limit: int) -> DataFrame:
    """Deal the members of families to cells (long column ``cell``) in which any two of one family meet.

    A family is one cell up to a total ``weight`` of ``limit``.  A larger one is cut into
    parts by a hash of the item, and every two parts make a cell.  Rows arrive
    sorted by cell.
    """
    large = members.groupBy(family).agg(F.sum(weight).alias("total")).where(F.col("total") > limit) \
        .select(F.col(family).alias("large"), F.ceil(2 * F.col("total") / limit).cast("int").alias("parts"))
    parts, part = F.coalesce("parts", F.lit(1)), F.pmod(F.xxhash64(item), F.coalesce("parts", F.lit(1)))
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda other: (other != part) | (parts == 1))
    cells = F.transform(others, lambda other: F.xxhash64(family, F.least(other.cast("long"), part), F.greatest(other.cast("long"), part)))
    return members.join(large, F.col(family) == F.col("large"), "left").select(F.explode(cells).alias("cell"), *members.columns) \
        .repartition("cell").sortWithinPartitions("cell")
