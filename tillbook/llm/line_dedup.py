"""Near-duplicate lines by a segment-partition edit join, and texts without repeated lines.

Two lines within ``max_edits`` edits: if the shorter one is cut into
``max_edits + 1`` segments, at least one segment stands unchanged in the
other, and not far from its place.  So every distinct line is stored under
the hashes of its segments, together with its length, and looked up by the
hashes of those of its substrings that could be a segment of a line of
its own length or up to ``max_edits`` less.  Candidates whose character
counts differ too much are dropped at once, and the rest is verified by a
banded edit distance in which one bit stands for one diagonal.  Lengths,
segments and edits count bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bitmaps import bit_filter, passes
from tillbook.llm.links import distinct_links, family_cells, marked_links, run_links, whole_runs
from tillbook.llm.rows import row_key
from tillbook.llm.text import NOT_NEWLINE, NOT_SPACE, Block, Tokens, blocks, hashes, prefix_sums, span_hashes, split
from tillbook.operators.groups import connected_components
from tillbook.session import run_folder

MAX_EDITS = 2
#: Shorter lines are compared for equality only.
MIN_BYTES = 40
#: Short lines are boilerplate if they have this many words and stand in this many places.  Ordinary short
#: sentences repeat by chance, but rarely as often.
SHORT_WORDS = 3
SHORT_REPEATS = 10
#: Keys and line ids are hashes whose lowest bits hold half of the line's character parity each; one more
#: bit of a key tells stored from looked-up ones.
PARITY_BITS = 16
PARITY_MASK = (1 << PARITY_BITS) - 1
HASH_SHIFT = np.uint64(PARITY_BITS + 1)
#: Text of one family that a task compares.
CELL_BYTES = 8 << 20


def segment(lengths: np.ndarray, i: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of segment ``i`` of lines of the given lengths, cut into ``parts`` nearly equal ones."""
    return lengths * i // parts, lengths * (i + 1) // parts


def probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Which substrings to look up: (how much shorter the stored line is, its segment, shift of the substring).

    Similar lines always share a segment ``i`` with at most ``i`` edits before
    it and at most ``max_edits - i`` behind it: with more before, fewer are left
    behind than there are segments, and one of those fits.  So it is shifted by at
    most ``i``, and by at most ``max_edits - i`` from where the line ends put it.
    """
    return [(less, i, shift) for less in range(max_edits + 1) for i in range(max_edits + 1)
            for shift in range(max(-i, less - (max_edits - i)), min(i, less + max_edits - i) + 1)]


def character_parity(block: Block, lines: Tokens) -> np.ndarray:
    """32 bits per line: which of 32 groups of byte values it holds an odd number of times.  An edit changes two at most."""
    bits = np.uint64(1) << (block.data % (2 * PARITY_BITS)).astype(np.uint64)
    odd = np.zeros(len(bits) + 1, np.uint64)
    np.bitwise_xor.accumulate(bits, out=odd[1:])
    return odd[lines.ends] ^ odd[lines.starts]


def line_ids(block: Block, lines: Tokens) -> np.ndarray:
    """An id per line text: its hash, with the upper half of the character parity in the lowest bits."""
    return (hashes(block, lines) & ~np.uint64(PARITY_MASK) | character_parity(block, lines) >> np.uint64(PARITY_BITS)).view(np.int64)


def line_keys(block: Block, lines: Tokens, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines, and the line of each.

    A key holds the hash of a segment or substring with its length and place,
    then one bit that says if the line is only looked up there (1) or stored too
    (0), then the lower half of the character parity.  A stored segment is also the
    substring to look up for lines of the same length, so one key does for both.
    """
    sums, lengths, parts = prefix_sums(block.data), lines.ends - lines.starts, max_edits + 1
    parity = character_parity(block, lines) & np.uint64(PARITY_MASK)
    keys, owners = [], []
    for less, i, shift in probes(max_edits):
        start, end = segment(lengths - less, i, parts)
        fits = np.flatnonzero((start + shift >= 0) & (end + shift <= lengths) & (end > start))
        begin, stop = (lines.starts + start + shift)[fits], (lines.starts + end + shift)[fits]
        tag = ((lengths[fits] - less) * parts + i).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        lookup_only = np.uint64(bool(less or shift) << PARITY_BITS)
        keys.append((span_hashes(sums, begin, stop) ^ tag) >> HASH_SHIFT << HASH_SHIFT | lookup_only | parity[fits])
        owners.append(fits)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def _long_lines(block: Block, min_bytes: int) -> tuple[Tokens, np.ndarray]:
    """Lines of at least ``min_bytes`` bytes, and the place of each among all lines of its text."""
    breaks = np.concatenate([[0], np.cumsum(~NOT_NEWLINE[block.data])])
    lines = split(block, NOT_NEWLINE)
    keep = lines.ends - lines.starts >= min_bytes
    place = breaks[lines.starts] - breaks[block.offsets[:-1]][lines.text_of()]
    kept = Tokens(lines.starts[keep], lines.ends[keep], np.concatenate([[0], np.cumsum(keep)])[lines.of_text])
    return kept, place[keep]


def _short_lines(lines: Tokens, block: Block, min_bytes: int) -> np.ndarray:
    """Which lines are shorter than ``min_bytes`` and have ``SHORT_WORDS`` words; a character of three bytes or more is a word too."""
    data = block.data
    begins = NOT_SPACE[data] & ((data < 128) | (data >= 192))
    begins[1:] &= ~NOT_SPACE[data[:-1]] | (data[1:] >= 0xE0)
    begins[lines.starts] = NOT_SPACE[data[lines.starts]]
    words = np.concatenate([[0], np.cumsum(begins)])
    return (lines.ends - lines.starts < min_bytes) & (words[lines.ends] - words[lines.starts] >= SHORT_WORDS)


def _occurrences(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                lines, place = _long_lines(block, 1)
                short = _short_lines(lines, block, min_bytes)
                kept = np.flatnonzero(short | (lines.ends - lines.starts >= min_bytes))
                rows = pa.array(block.first + lines.text_of()[kept])
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[kept].astype(np.int32)),
                                       pa.array(line_ids(block, lines)[kept]), pa.array(short[kept])],
                                      ["doc_id", "key", "place", "line", "short"])

    return run


def _emit_keys(min_bytes: int, max_edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                lines, _ = _long_lines(block, min_bytes)
                ids, first = np.unique(line_ids(block, lines), return_index=True)
                once = Tokens(lines.starts[first], lines.ends[first], np.array([0, len(first)]))
                keys, owners = line_keys(block, once, max_edits)
                yield pa.record_batch([pa.array(keys), pa.array(ids[owners])], ["key", "line"])

    return run


def _candidates(max_edits: int):
    """Links between lines of one segment that may be similar by their characters; rows arrive sorted by segment and line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches):
            keys, lines = part.column(1).to_numpy(), part.column(2).to_numpy()
            parity = (keys & PARITY_MASK) << PARITY_BITS | lines & PARITY_MASK
            yield marked_links(part.column(0).to_numpy(), lines, parity, 2 * max_edits)

    return run


def within_edits(left: list[bytes], right: list[bytes], max_edits: int) -> np.ndarray:
    """Whether each pair is within ``max_edits`` edits; all pairs advance together, byte by byte.

    Bit ``o`` of state ``d`` says that the bytes so far match all but
    ``d`` edits on the diagonal ``o - max_edits``.
    """
    width, n = 2 * max_edits + 1, len(left)
    order = np.argsort([-len(x) for x in left], kind="stable")
    a, b = [left[i] for i in order], [right[i] for i in order]
    sizes, others = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
    a_data, b_data = np.frombuffer(b"".join(a), np.uint8), np.frombuffer(b"".join(b) + b"\0", np.uint8)
    a_at, b_at = np.cumsum(sizes) - sizes, np.cumsum(others) - others
    mask = np.uint64((1 << width) - 1)
    one = np.uint64(1)
    # before the first byte, diagonal +d is reached by d insertions
    state = [np.full(n, ((1 << d + 1) - 1) << max_edits, np.uint64) & mask for d in range(max_edits + 1)]
    near = np.abs(sizes - others) <= max_edits
    last = (others - sizes + max_edits).clip(0, width - 1).astype(np.uint64)
    result = np.zeros(n, bool)
    active = n
    for i in range(int(sizes[0]) if n else 0):
        while sizes[active - 1] <= i:
            active -= 1
            result[active] = state[max_edits][active] >> last[active] & one
        byte, equal = a_data[a_at[:active] + i], np.zeros(active, np.uint64)
        for o in range(width):
            j = i + o - max_edits
            inside = (j >= 0) & (j < others[:active])
            equal |= (inside & (b_data[np.where(inside, b_at[:active] + j, 0)] == byte)).astype(np.uint64) << np.uint64(o)
        below = None
        for d in range(max_edits + 1):
            old = state[d][:active]
            new = old & equal
            if d:
                new |= before | before >> one | (below << one & mask)  # replaced, deleted, inserted
            before, below = old.copy(), new
            state[d][:active] = new
    result[:active] = (state[max_edits][:active] >> last[:active] & one).astype(bool)
    out = np.empty(n, bool)
    out[order] = result & near
    return out


def _compare(max_edits: int):
    """Link the lines of each cell within ``max_edits`` edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches):
            lines, texts = part.column(1).to_numpy(), part.column(2).cast(pa.binary()).to_pylist()

            def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return within_edits([texts[i] for i in a.tolist()], [texts[i] for i in b.tolist()], max_edits)

            low, high = run_links(part.column(0).to_numpy(), near)
            yield distinct_links(lines[low], lines[high])

    return run


def _texts(min_bytes: int, wanted: np.ndarray):
    """The texts of the lines whose bit is set in the filter ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                lines, _ = _long_lines(block, min_bytes)
                ids, first = np.unique(line_ids(block, lines), return_index=True)
                keep = passes(wanted, ids >> PARITY_BITS)
                ids, first, data = ids[keep], first[keep], block.data.tobytes()
                yield pa.record_batch([pa.array(ids), pa.array(
                    [data[s:e] for s, e in zip(lines.starts[first].tolist(), lines.ends[first].tolist())], pa.binary()).cast(pa.string())],
                    ["line", "content"])

    return run


def similar_lines(texts: DataFrame, max_edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return (a, b): links between ids of different lines of column ``text`` that connect whatever ``max_edits`` edits connect.

    Lines that share a segment and may be similar are a family, directly or through
    others, and each family is compared line by line.  Only texts of such lines are
    shuffled: a filter of fixed size picks them where they are read, and the join
    after it drops the few others that it lets through.
    """
    spark, segment_hash = texts.sparkSession, F.shiftright("key", int(HASH_SHIFT))
    maybe = texts.mapInArrow(_emit_keys(min_bytes, max_edits), "key long, line long").select(segment_hash.alias("segment"), "key", "line") \
        .repartition("segment").sortWithinPartitions("segment", "line").mapInArrow(_candidates(max_edits), "a long, b long").distinct()
    families = connected_components(maybe).toDF("line", "family")
    wanted = bit_filter(families.select(F.shiftright("line", PARITY_BITS).alias("line")), "line")
    path = run_folder(spark, "line-texts")
    texts.mapInArrow(_texts(min_bytes, wanted), "line long, content string").join(families.hint("merge"), "line").dropDuplicates(["line"]) \
        .withColumn("size", F.octet_length("content")).write.parquet(path)
    cells = family_cells(spark.read.parquet(path), "line", "family", "size", CELL_BYTES)
    return cells.select("cell", "line", "content").mapInArrow(_compare(max_edits), "a long, b long").distinct()


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (key, places): the lines of each document that repeat an earlier one, if any.

    Lines linked by at most ``max_edits`` edits, directly or through others,
    are one group; its first line is the one in the smallest document id, at
    the smallest place; rows without an id come before all others.  Places count
    all lines of a text from 0.  Lines under ``min_bytes`` repeat only as exact copies,
    and count if they have ``SHORT_WORDS`` words and ``SHORT_REPEATS`` places.  The key is :func:`row_key`: rows that share an id
    but not the text are documents of their own, those that share both are one.
    All tables of lines grow with the documents, so they join by sorted merges: a
    broadcast would gather them on the driver.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    found = source.mapInArrow(_occurrences(min_bytes), f"doc_id {kind}, key long, place int, line long, short boolean").checkpoint()
    groups = connected_components(similar_lines(source.select("text"), max_edits, min_bytes)).toDF("line", "group")
    lines = found.groupBy("line").agg(F.min(F.struct("doc_id", "place", "key")).alias("first"), F.first("short").alias("brief"), F.count("*").alias("n")) \
        .where(~F.col("brief") | (F.col("n") >= SHORT_REPEATS)).join(groups.hint("merge"), "line", "left")
    # a line without similar ones is a group of its own; if it stands in one place only, nothing repeats it
    lines = lines.where("group is not null or n > 1").select("line", F.coalesce("group", "line").alias("group"), "first")
    leaders = lines.groupBy("group").agg(F.min("first").alias("first"))
    firsts = lines.select("line", "group").join(leaders.hint("merge"), "group").select("line", "first")
    return found.join(firsts.hint("merge"), "line").where(F.struct("doc_id", "place", "key") != F.col("first")) \
        .groupBy("key").agg(F.collect_set("place").alias("places"))


def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The texts without the lines at ``places``; only texts that lose lines are taken out of the column."""
    loses = pc.greater(pc.fill_null(pc.list_value_length(places), 0), 0)
    out = []
    for text, dropped in zip(texts.filter(loses), places.filter(loses)):
        dropped = set(dropped.as_py())
        out.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in dropped))
    return pc.replace_with_mask(texts, loses, pa.array(out, texts.type))


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES,
                        id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_dropped") -> DataFrame:
    """All documents with all their columns, without repeated lines, and how many each lost (``count_col``).

    Every document stays, if need be with an empty text; null texts stay null.
    A column that is already named ``count_col`` is replaced.
    """
    prefix = "_" * (1 + max(map(len, docs.columns)))  # names that no column of the documents has
    key, places = f"{prefix}key", f"{prefix}places"
    repeats = repeated_lines(docs, max_edits, min_bytes, id_col, text_col).toDF(key, places)
    return docs.join(repeats.hint("merge"), row_key(id_col, text_col) == F.col(key), "left") \
        .withColumn(text_col, F.arrow_udf(_without, "string")(text_col, places)) \
        .withColumn(count_col, F.when(F.col(places).isNull(), 0).otherwise(F.size(places)).cast("long")).drop(key, places)
