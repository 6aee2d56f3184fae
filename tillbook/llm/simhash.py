"""Near-duplicate documents by SimHash fingerprints, joined through Golay-code keys.

The binary Golay code puts every 23-bit vector within 3 bits of exactly one
of 4096 codewords.  Two vectors that differ in at most 2 bits have a vector
within 1 bit of both, so the codewords nearest to a vector's 24 closest
vectors (itself included, 1 or 6 codewords) always share a member with those
of the other.  A 64-bit fingerprint is cut into segments of 23, 23 and 18
bits.  When fingerprints differ in at most 4 bits, either each segment
differs in at most 2, and they share a triple of codewords, or one segment
takes 3 or more, and of the other two one is equal and the other differs in
at most 1.  Joining on both kinds of key therefore misses no pair, and every
candidate is verified by its exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.links import marked_links, whole_runs
from tillbook.llm.rows import row_key
from tillbook.llm.text import LOWER, NOT_SPACE, blocks, split
from tillbook.operators.groups import connected_components

MAX_DISTANCE = 4
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The Golay code's generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
_SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)


def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator."""
    rest = vectors.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = rest ^ (((rest >> np.uint32(bit)) & np.uint32(1)) * np.uint32(GENERATOR << bit - 11))
    return rest


def _error_table() -> np.ndarray:
    """The error of at most 3 bits that leaves each syndrome."""
    ones = np.concatenate([[0], 1 << np.arange(23)])
    errors = (ones[:, None, None] ^ ones[None, :, None] ^ ones[None, None, :]).ravel().astype(np.uint32)
    table = np.zeros(2048, np.uint32)
    table[_syndromes(errors)] = errors
    return table


_LOW, _HIGH, _ERRORS = _syndromes(np.arange(4096)), _syndromes(np.arange(2048) << 12), _error_table()


def nearest_codewords(vectors: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit vector."""
    v = vectors.astype(np.uint32)
    return (v ^ _ERRORS[_LOW[v & np.uint32(4095)] ^ _HIGH[v >> np.uint32(12)]]) >> np.uint32(11)


def _close_codewords(vectors: np.ndarray, width: int) -> np.ndarray:
    """Per row, the distinct codeword indexes of the vector and its neighbours, -1 in unused places."""
    flips = np.concatenate([[0], 1 << np.arange(width)]).astype(np.uint32)
    found = np.sort(nearest_codewords(vectors[:, None].astype(np.uint32) ^ flips).astype(np.int64), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and for each key the row it came from."""
    prints = fingerprints.astype(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    words = [_close_codewords(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
    a, b, c = words[0][:, :, None, None], words[1][:, None, :, None], words[2][:, None, None, :]
    row, i, j, k = np.nonzero((a >= 0) & (b >= 0) & (c >= 0))
    keys, rows = [words[0][row, i] << 24 | words[1][row, j] << 12 | words[2][row, k]], [row]
    for kind, (exact, near) in enumerate([(0, 1), (1, 0), (0, 2), (2, 0), (1, 2), (2, 1)], 1):
        row, i = np.nonzero(words[near] >= 0)
        keys.append(kind << 40 | parts[exact][row] << 12 | words[near][row, i])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = split(block, NOT_SPACE)
                lengths = words.ends - words.starts
                # the words again, each followed by one space
                ends = np.cumsum(lengths + 1)
                inside = NOT_SPACE[block.data]
                joined = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
                kept = np.ones(len(joined), bool)
                kept[ends - 1] = False
                joined[kept] = LOWER[block.data[inside]]
                joined = joined.tobytes()
                counts = np.diff(words.of_text)
                shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
                first = np.repeat(words.of_text[:-1], shingles) + np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
                last = np.minimum(first + shingle_words, np.repeat(words.of_text[1:], shingles)) - 1
                spans = map(slice, (ends - lengths - 1)[first].tolist(), (ends - 1)[last].tolist())
                hashed = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, len(first))
                yield pa.record_batch([batch.column(0).slice(block.first, block.last - block.first),
                                       pa.array(_majority(hashed, shingles).view(np.int64))], ["doc_id", "bits"])

    return run


def _majority(hashed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits set in more than half of them."""
    # 255 hashes at a time: each bit counts in a byte of its own
    pieces = -(-counts // 255)
    at = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    totals = np.zeros((len(counts), 64), np.int64)
    if len(at):
        lanes = np.add.reduceat(_SPREAD[hashed.view(np.uint8).reshape(-1, 8)], at, axis=0)
        some = counts > 0
        totals[some] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 64), (np.cumsum(pieces) - pieces)[some], axis=0, dtype=np.int64)
    return np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, bits): the 64-bit SimHash of each whole text, as a signed long.

    ASCII letters are lower-cased; a text with fewer words than a shingle is
    one shingle, and one without words, or null, has the fingerprint 0.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, bits long")


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 2000):
            part = prints[at:at + 2000]
            keys, rows = golay_keys(part)
            yield pa.record_batch([pa.array(keys), pa.array(part[rows])], ["key", "bits"])


def _link(distance: int):
    """Link the fingerprints of each key, which arrive sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches):
            keys, prints = part.column(0).to_numpy(), part.column(1).to_numpy()
            yield marked_links(keys, prints, prints, distance)

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect whatever fingerprints (column ``bits``) at most ``max_distance`` bits apart connect."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find pairs of up to {MAX_DISTANCE} differing bits")
    # A fingerprint is small but has up to 250 keys, so they are dealt to as many tasks as a shuffle has.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.select("bits").distinct().repartition(tasks, "bits").mapInArrow(_emit_keys, "key long, bits long")
    return keyed.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(_link(max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, bits, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest id that links lead to.  Equal
    fingerprints are joined once, not pair by pair.  Repeated ids keep their
    rows.  An empty table gives an empty table.
    """
    prints = simhash(docs, shingle_words, id_col, text_col).checkpoint()
    groups = connected_components(fingerprint_links(prints, max_distance)).toDF("bits", "group")
    smallest = prints.groupBy("bits").agg(F.min("doc_id").alias("least")).join(groups, "bits", "left") \
        .withColumn("group", F.coalesce("group", "bits")).checkpoint()
    members = smallest.groupBy("group").agg(F.min("least").alias("component_id"))
    labelled = smallest.join(members, "group").select("bits", "component_id")
    return prints.join(labelled, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows without an id come last.  Rows that share an id but not the text are
    documents of their own; of rows that share both, one stays at most.
    """
    key = "_" * (1 + max(map(len, docs.columns)))  # a name that no column of the documents has
    name = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"))
    found = near_duplicates(docs.select(name.alias("name"), F.col(text_col).alias("text")), shingle_words, max_distance, "name")
    kept = found.where("doc_id = component_id").select(F.col("doc_id.key").alias("kept"))
    return docs.withColumn(key, row_key(id_col, text_col)).join(kept, F.col(key) == kept["kept"], "left_semi").dropDuplicates([key]).drop(key)
