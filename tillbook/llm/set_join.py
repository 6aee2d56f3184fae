"""Documents that share nearly all their word n-grams, by a token-group matrix.

Documents become sets of hashed n-grams, and equal sets one.  Similar sets
stand together in groups, and a matrix tells which n-grams any set of a group
has.  How many n-grams of a query set a group has bounds its overlap with every
set in that group; only groups where that is enough are opened, and their
sets compared exactly.

A matrix over a whole corpus would not fit anywhere, so sets are first dealt
into families.  The hash range is cut into segments, one more than the
n-grams in which two similar sets can differ, so at least one segment is
equal in both.  Moreover, around the ring of segments there is one from which
the first ``k`` segments differ in fewer than ``k`` n-grams, for every ``k``; a
64-bit mark of the next segments checks that.  Sets that agree in both, directly or
through others, are a family, and each family has a matrix of its own.  How
many segments a set has depends on its size, so it takes those of its own size
band and of the one below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bitmaps import bit_filter, passes
from tillbook.llm.links import distinct_links, family_cells, marked_links, whole_runs
from tillbook.llm.text import LOWER, NOT_SPACE, Block, blocks, grams, hashes, lists, mix, ragged, split, within_texts
from tillbook.operators.groups import connected_components
from tillbook.session import run_folder

SHINGLE_WORDS = 3
MIN_PERCENT = 90
#: Segments that a mark covers, its own included.
MARK_SEGMENTS = 8
#: N-grams of a family that one task compares, cells of its matrix, and sets in a group at least.
CELL_TOKENS = 2_000_000
MATRIX_CELLS = 32_000_000
GROUP_SETS = 16


def bands(min_percent: int) -> np.ndarray:
    """Least sizes of the size bands: sets of one band are similar only to sets of the same and the two next to it."""
    sizes = [max(1, min_percent // (100 - min_percent))]  # smaller sets are similar only if equal
    while sizes[-1] < 1 << 31:
        sizes.append(sizes[-1] * 100 // min_percent + 1)
    return np.array(sizes)


def _sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in rising order, and where each text's begin."""
    tokens = split(block, NOT_SPACE)
    of_text, counts = tokens.of_text, np.diff(tokens.of_text)
    word = hashes(block, tokens, LOWER)
    found, owner = [], []
    for n in range(1, words + 1):
        keys, inside = grams(word, n), within_texts(of_text, n)
        text = np.repeat(np.arange(len(counts)), counts)[:len(keys)]
        if n < words:  # shorter texts are one n-gram
            inside = inside & (counts[text] == n)
        found.append(keys[inside])
        owner.append(text[inside])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(found)
    order = order[np.argsort(owner[order], kind="stable")]
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _digests(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5BD1E995)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _members(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, offsets = _sets(block, words)
                yield pa.record_batch([batch.column(0).slice(block.first, block.last - block.first), pa.array(np.diff(offsets)),
                                       pa.array(_digests(found, offsets))], ["doc_id", "n_shingles", "set"])

    return run


def segment_keys(found: np.ndarray, offsets: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all segments of the sets, the mark of each and the set it belongs to; a key's lowest 3 bits tell how far marks may differ."""
    limits, sizes = bands(min_percent), np.diff(offsets)
    keys, marks, owners = [], [], []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
    odd = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.uint64(1) << (found & np.uint64(63)))])
    for below in (0, 1):
        band = np.searchsorted(limits, sizes, "right") - 1 - below
        some = np.flatnonzero(band >= 0)
        most = limits[band[some] + 1] - 1
        # two similar sets, the smaller one of this band, differ in fewer n-grams than there are segments
        count = (most + most * 100 // min_percent) * (100 - min_percent) // (100 + min_percent) + 1
        first = np.cumsum(count) - count
        item = np.repeat(np.arange(len(some)), sizes[some])
        inside = offsets[some][item] + ragged(sizes[some])
        at = first[item] + ((found[inside] >> np.uint64(32)) * count[item].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        owner, place = np.repeat(np.arange(len(some)), count), ragged(count)
        # where each segment begins among all n-grams; empty ones begin where the next does
        n = np.bincount(at, minlength=len(owner))
        begin = offsets[some][owner] + (np.cumsum(n) - n) - (np.cumsum(sizes[some]) - sizes[some])[owner]
        end, width = begin + n, np.minimum(count, MARK_SEGMENTS)[owner]
        over = np.maximum(place + width - count[owner], 0)
        last = np.arange(len(owner)) + width - over - 1
        front = first[owner]
        mark = odd[end[last]] ^ odd[begin] ^ np.where(over > 0, odd[end[front + np.maximum(over - 1, 0)]] ^ odd[begin[front]], np.uint64(0))
        tag = mix((band[some][owner] << 32 | place).astype(np.uint64) + np.uint64(1))
        keys.append(mix((sums[end] - sums[begin]) ^ tag) & ~np.uint64(7) | (width - 1).astype(np.uint64))
        marks.append(mark)
        owners.append(some[owner])
    return np.concatenate(keys), np.concatenate(marks), np.concatenate(owners)


def _new_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The sets of each block that the task has not met before: digests, n-grams and offsets."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            found, offsets = _sets(block, words)
            digests, first = np.unique(_digests(found, offsets), return_index=True)
            new = ~np.isin(digests, seen, assume_unique=True)
            seen = np.union1d(seen, digests)
            first, sizes = first[new], np.diff(offsets)[first[new]]
            yield digests[new], found[np.repeat(offsets[first], sizes) + ragged(sizes)], np.concatenate([[0], np.cumsum(sizes)])


def _keys(words: int, min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, found, offsets in _new_sets(batches, words):
            keys, marks, owner = segment_keys(found, offsets, min_percent)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(digests[owner]), pa.array(marks.view(np.int64))], ["key", "set", "mark"])

    return run


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in whole_runs(batches):
        keys, sets, marks = (part.column(i).to_numpy() for i in range(3))
        yield marked_links(keys, sets, marks, keys & 7)


def _wanted_sets(words: int, wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests, found, offsets in _new_sets(batches, words):
            keep = np.flatnonzero(passes(wanted, digests))
            sizes = np.diff(offsets)[keep]
            tokens = found[np.repeat(offsets[keep], sizes) + ragged(sizes)].view(np.int64)
            yield pa.record_batch([pa.array(digests[keep]), lists(pa.array(tokens), sizes)], ["set", "tokens"])

    return run


def similar_sets(tokens: np.ndarray, offsets: np.ndarray, min_percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect what all pairs similar enough connect, by a token-group matrix."""
    sizes = np.diff(offsets)
    order = np.lexsort((sizes, tokens[offsets[:-1]]))  # similar sets mostly have the same least n-gram
    sizes = sizes[order]
    names, token = np.unique(tokens[np.repeat(offsets[order], sizes) + ragged(sizes)], return_inverse=True)
    begin, n = np.concatenate([[0], np.cumsum(sizes)]), len(sizes)
    per_group = max(GROUP_SETS, -(-n * len(names) // MATRIX_CELLS))
    groups = -(-n // per_group)
    matrix = np.zeros((groups, len(names)), bool)
    matrix[np.repeat(np.arange(n) // per_group, sizes), token] = True
    label, own, links = np.arange(n), np.zeros(len(names), bool), []
    for i in range(n - 1):
        mine = token[begin[i]:begin[i + 1]]
        here = (i + 1) // per_group
        overlap = np.count_nonzero(matrix[here:, mine], axis=1)
        own[mine] = True
        for group in (here + np.flatnonzero(100 * overlap >= min_percent * sizes[i])).tolist():
            low, high = max(i + 1, group * per_group), min(n, (group + 1) * per_group)
            if (label[low:high] == label[i]).all():
                continue
            shared = np.add.reduceat(own[token[begin[low]:begin[high]]].astype(np.int64), begin[low:high] - begin[low])
            for j in (low + np.flatnonzero(100 * shared >= min_percent * (sizes[i] + sizes[low:high] - shared))).tolist():
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    links.append((int(order[i]), int(order[j])))
        own[mine] = False
    return links


def _compare(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches):
            cells, sets = part.column(0).to_numpy(), part.column(1).to_numpy()
            tokens, ends = part.column(2).flatten().to_numpy(), np.cumsum(part.column(2).value_lengths().to_numpy())
            offsets = np.concatenate([[0], ends])
            bounds = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]]).tolist()
            found = []
            for low, high in zip(bounds, bounds[1:]):
                inside = tokens[offsets[low]:offsets[high]]
                found += [(sets[low + a], sets[low + b]) for a, b in similar_sets(inside, offsets[low:high + 1] - offsets[low], min_percent)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield distinct_links(pairs[:, 0], pairs[:, 1])

    return run


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every document.

    Documents link when they share at least ``min_percent`` (50 to 99) percent of all the
    n-grams that either has; ``component_id`` is the smallest id that links lead to.
    ASCII letters are lower-cased.  A text with fewer words than an n-gram
    is one n-gram; without words, or null, it is linked with nothing.  Repeated ids
    keep their rows; null ids are never the smallest.  An empty table gives an empty table.
    """
    if not 50 <= min_percent < 100:
        raise ValueError("min_percent must be from 50 to 99")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "set-join")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts, kind = source.select("text"), source.schema["doc_id"].dataType.simpleString()
    source.mapInArrow(_members(shingle_words), f"doc_id {kind}, n_shingles long, set long").write.parquet(f"{folder}/members")
    agreeing = texts.mapInArrow(_keys(shingle_words, min_percent), "key long, set long, mark long") \
        .repartition("key").sortWithinPartitions("key", "set").mapInArrow(_agreeing, "a long, b long").distinct()
    families = connected_components(agreeing).toDF("set", "family")
    texts.mapInArrow(_wanted_sets(shingle_words, bit_filter(families, "set")), "set long, tokens array<long>") \
        .join(families, "set").withColumn("size", F.size("tokens")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = family_cells(sets, "set", "family", "size", CELL_TOKENS).select("cell", "set", "tokens").mapInArrow(_compare(min_percent), "a long, b long")
    groups = connected_components(links).toDF("set", "group")

    members = spark.read.parquet(f"{folder}/members")
    some = members.where("n_shingles > 0")
    least = some.groupBy("set").agg(F.min("doc_id").alias("least")).join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    least.write.parquet(f"{folder}/least")
    least = spark.read.parquet(f"{folder}/least")
    labels = least.join(least.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("set", "component_id")
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(labels, "set").select("doc_id", "n_shingles", "component_id").union(alone)
