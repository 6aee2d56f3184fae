"""SentencePiece encoding and decoding, with the ids that the model itself defines.

No piece spans the start of a run of spaces, so each run of spaces with the
word behind it is a unit of its own.  Each distinct unit is encoded once, and
units of similar length advance together as rows of an array: the hashes of
their substrings probe the sorted keys of the pieces, and maxima over columns
choose for all rows at once.

- In a unigram model the best cut has the highest sum of piece scores; a
  Viterbi search finds it and stores the way to each position.
- In a BPE model the pieces are defined by merging: of all neighbours that
  form a piece, the best-scored (the first of equals) merge, until none do.
  No sum of scores leads to the same pieces, so the merges are made.

Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tillbook.llm.text import blocks, byte_codes, lists, mix, powers, prefix_sums, ragged, span_hashes

#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
#: A task remembers this many encoded units before it starts anew.
KNOWN_UNITS = 1_000_000
#: Units longer than this merge one by one, from a queue.
LONG_UNIT = 2000
#: Units up to this length merge together; longer ones with those up to a quarter longer.
SHORT_UNIT = 16
#: Bytes of units that merge at a time.
MERGED_BYTES = 200_000
#: Piece ids that are decoded at a time.
DECODED_IDS = 500_000
#: The piece keys are looked up from an index over so many leading bits.
INDEX_BITS = 18
_MARK = "▁"


@dataclass
class Pieces:
    """A model's pieces as arrays: all bytes, one after the other, and what the search looks up."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    key_ids: np.ndarray
    key_scores: np.ndarray
    widths: np.ndarray
    byte_ids: np.ndarray
    unknown_score: float
    merges: bool
    index: np.ndarray
    index_depth: int

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands among the sorted keys, and whether it does."""
        at = self.index[hashed >> np.uint64(64 - INDEX_BITS)]
        for _ in range(self.index_depth):
            at = at + (self.keys[at] < hashed)
        return at, self.keys[at] == hashed


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte pieces and no text normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, normal, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            if piece.lstrip(_MARK).count(_MARK):
                raise ValueError("a piece that goes on behind a space is not supported")
            normal.append(i)
            texts.append(piece.replace(_MARK, " ").encode())
    if not byte_ids.any():
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    lengths = np.array([len(t) for t in texts])
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths
    ids = np.array(normal)
    keys = span_hashes(prefix_sums(data), starts[ids], (starts + lengths)[ids])
    order = np.argsort(keys)
    scores = np.array([model.get_score(int(i)) for i in ids])
    keys = keys[order]
    index = np.searchsorted(keys, np.arange(1 << INDEX_BITS, dtype=np.uint64) << np.uint64(64 - INDEX_BITS))
    depth = int(np.diff(np.append(index, len(keys))).max())
    return Pieces(data, starts, lengths, np.append(keys, np.uint64(2**64 - 1)), np.append(ids[order], 0).astype(np.int32),
                  np.append(scores[order], -np.inf), np.unique(lengths[ids]), byte_ids,
                  float(scores.min()) - UNKNOWN_PENALTY, _is_bpe(model), index.astype(np.int32), depth)


def _is_bpe(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether pieces come from merges."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    return proto.trainer_spec.model_type == proto.trainer_spec.BPE


def _viterbi(units: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Encode units of one length (rows of bytes); return their ids, one unit after the other, and the numbers of ids."""
    n, length = units.shape
    power, inverse = powers(length)
    sums = np.zeros((length + 1, n), np.uint64)
    np.cumsum(byte_codes()[units.T] * power[:length, None], axis=0, out=sums[1:])
    # Ways to reach each end: the widest piece first, single bytes last.  The
    # first byte of a character outside the vocabulary pays for all of it.
    widths = np.append(pieces.widths[pieces.widths <= length][::-1], 1)
    scores = np.full((length + 1, len(widths), n), -np.inf)
    ids = np.zeros((length + 1, len(widths), n), np.int32)
    for i, width in enumerate(widths[:-1]):
        found = mix((sums[width:] - sums[:-width]) * inverse[:length + 1 - width, None])
        at, known = pieces.find(found)
        scores[width:, i] = np.where(known, pieces.key_scores[at], -np.inf)
        ids[width:, i] = pieces.key_ids[at]
    scores[1:, -1] = np.where((units.T & 0xC0) == 0x80, 0.0, pieces.unknown_score)
    ids[1:, -1] = pieces.byte_ids[units.T]

    before = int(widths[0])
    best = np.full((before + length + 1, n), -np.inf)
    best[before] = 0.0
    way, rows = np.zeros((length + 1, n), np.int64), np.arange(n)
    for end in range(1, length + 1):
        reached = best[before + end - widths] + scores[end]
        way[end] = reached.argmax(0)
        best[before + end] = reached[way[end], rows]
    path = np.full((n, length), -1, np.int32)
    active, end = rows, np.full(n, length)
    while len(active):
        chosen = way[end, active]
        start = end - widths[chosen]
        path[active, start] = ids[end, chosen, active]
        active, end = active[start > 0], start[start > 0]
    used = path >= 0
    return path[used], used.sum(1)


def _merge_long(unit: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The ids of one long unit: a queue holds the possible merges, so the time grows little faster than the unit."""
    data, text, ids = pieces.data.tobytes(), unit.tobytes(), pieces.key_ids[:-1]
    known = {data[s:s + n]: (-score, i) for s, n, score, i in zip(
        pieces.starts[ids].tolist(), pieces.lengths[ids].tolist(), pieces.key_scores[:-1].tolist(), ids.tolist())}
    first = (unit & 0xC0) != 0x80
    first[0] = True
    starts = np.flatnonzero(first).tolist()
    after = dict(zip(starts, [*starts[1:], len(text)]))  # where the symbol that starts here ends
    before = dict(zip(starts[1:], starts))
    queue = []

    def offer(left: int) -> None:
        right = after[left]
        if right < len(text) and (found := known.get(text[left:after[right]])):
            heapq.heappush(queue, (found[0], left, after[right]))

    for start in starts:
        offer(start)
    while queue:
        _, left, end = heapq.heappop(queue)
        right = after.get(left, len(text))
        if right == len(text) or after[right] != end:
            continue  # one of the two has merged since
        after[left] = end
        del after[right]
        if end < len(text):
            before[end] = left
        offer(left)
        if left:
            offer(before[left])
    out = []
    for start, end in after.items():
        found = known.get(text[start:end])
        out += [found[1]] if found else pieces.byte_ids[unit[start:end]].tolist()
    return np.array(out, np.int32)


def _merge(units: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_viterbi`, for pieces that come from merges; each row holds a unit of its own length and any bytes behind it."""
    n, width = units.shape
    if width > LONG_UNIT:
        found = [_merge_long(unit[:length], pieces) for unit, length in zip(units, lengths.tolist())]
        return np.concatenate(found), np.array([len(ids) for ids in found])
    power, inverse = powers(width)
    sums = np.zeros((n, width + 1), np.uint64)
    np.cumsum(byte_codes()[units] * power[:width], axis=1, out=sums[:, 1:])

    def look_up(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pieces.find(mix((sums[rows, ends] - sums[rows, starts]) * inverse[starts]))

    # Symbols begin as characters; column i of `ends` and `before` belongs to the symbol that starts at byte i.
    first = ((units & 0xC0) != 0x80) & (np.arange(width) < lengths[:, None])
    first[:, 0] = True
    rows, starts = np.nonzero(first)
    last = np.append(rows[1:] != rows[:-1], True)
    after = np.where(last, lengths[rows], np.append(starts[1:], width))
    ends, before = np.repeat(lengths.astype(np.int32)[:, None], width + 1, axis=1), np.full((n, width + 1), -1, np.int32)
    ends[rows, starts] = after
    before[rows[~last], after[~last]] = starts[~last]
    scores = np.full((n, width), -np.inf)

    def score(rows: np.ndarray, starts: np.ndarray, right: np.ndarray) -> None:
        """How well the symbol at ``starts`` merges with the one at ``right``."""
        at, found = look_up(rows, starts, ends[rows, right])
        scores[rows, starts] = np.where(found & (right < lengths[rows]), pieces.key_scores[at], -np.inf)

    score(rows, starts, after)
    active = np.arange(n)
    while len(active):
        left = scores[active].argmax(1)
        some = scores[active, left] > -np.inf
        active, left = active[some], left[some]
        right = ends[active, left]
        end = ends[active, right]
        ends[active, left], first[active, right], scores[active, right] = end, False, -np.inf
        before[active, end] = left
        score(active, left, end)
        inner = left > 0
        score(active[inner], before[active[inner], left[inner]], left[inner])

    rows, starts = np.nonzero(first)
    stops = ends[rows, starts]
    at, known = look_up(rows, starts, stops)
    sizes = np.where(known, 1, stops - starts)
    within = ragged(sizes)
    rows, ids = np.repeat(rows, sizes), np.repeat(pieces.key_ids[at], sizes)
    spelled = np.repeat(~known, sizes)
    ids[spelled] = pieces.byte_ids[units[rows, np.repeat(starts, sizes) + within][spelled]]
    return ids, np.bincount(rows, minlength=n)


def _encode_units(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each unit, one unit after the other, and the numbers of ids."""
    order = np.argsort(lengths, kind="stable")
    out, counts, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    while at < len(order):
        length = int(lengths[order[at]])
        width = max(SHORT_UNIT, min(length * 5 // 4, LONG_UNIT)) if pieces.merges and length <= LONG_UNIT else length
        alike = int(np.searchsorted(lengths, width, "right", sorter=order))
        width = int(lengths[order[alike - 1]])
        step = max(1, MERGED_BYTES // width if pieces.merges else 2_000_000 // (width * min(width, len(pieces.widths) + 1)))
        for first in range(at, alike, step):
            rows = order[first:min(alike, first + step)]
            units = data[np.minimum(starts[rows, None] + np.arange(width), len(data) - 1)]
            ids, n = _merge(units, lengths[rows], pieces) if pieces.merges else _viterbi(units, pieces)
            out.append(ids)
            counts.append(n)
        at = alike
    ids, counts = np.concatenate(out), np.concatenate(counts)
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    begins = (np.cumsum(counts) - counts)[back]
    counts = counts[back]
    return ids[np.repeat(begins, counts) + ragged(counts)], counts


class Known:
    """Units encoded so far: sorted keys, and where the ids of each stand."""

    def __init__(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are new."""
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add new units, sorted by key."""
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])


def encode_texts(texts: pa.Array, pieces: Pieces, known: Known | None = None) -> pa.Array:
    """The piece ids of each text; empty and null texts have none."""
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded_parts(texts, pieces, known or Known())])


def encoded_parts(texts: pa.Array, pieces: Pieces, known: Known) -> Iterator[pa.Array]:
    """The result of :func:`encode_texts` in parts of about a block of text each, so that a batch is never held twice."""
    for block in blocks(texts):
        # every text begins with one space more
        some = np.diff(block.offsets) > 0
        data = np.full(len(block.data) + int(some.sum()), 32, np.uint8)
        begins = block.offsets[:-1] + np.cumsum(some) - some
        own = np.ones(len(data), bool)
        own[begins[some]] = False
        data[own] = block.data
        spaces = data == 32
        first = spaces & ~np.concatenate([[False], spaces[:-1]])
        first[begins[some]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.append(starts, len(data)))
        keys = span_hashes(prefix_sums(data), starts, starts + lengths)
        keys, example, unit = np.unique(keys, return_index=True, return_inverse=True)
        new = known.lacks(keys)
        known.add(keys[new], *_encode_units(data, starts[example[new]], lengths[example[new]], pieces))
        unit = np.searchsorted(known.keys, keys)[unit]
        at, counts = known.starts[unit], known.counts[unit]
        ids = known.ids[np.repeat(at, counts) + ragged(counts)]
        if len(known.keys) > KNOWN_UNITS:
            known.__init__()
        of_text = np.searchsorted(starts, np.append(begins, len(data)))
        totals = np.concatenate([[0], np.cumsum(counts)])[of_text]
        yield lists(pa.array(ids), np.diff(totals))


def decode_ids(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of piece ids; null lists give null, and broken characters U+FFFD."""
    values = ids.flatten().to_numpy(zero_copy_only=False)
    counts = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    data = b"".join(_spelled(values[at:at + DECODED_IDS], pieces) for at in range(0, len(values), DECODED_IDS))
    ends = np.concatenate([[0], np.cumsum(pieces.lengths[values], dtype=np.int64)])[np.cumsum(counts)].tolist()
    texts, start = [], 0
    for end, given in zip(ends, ids.is_valid().to_pylist()):
        # the first space is not the text's own
        texts.append(data[start:end].removeprefix(b" ").decode(errors="replace") if given else None)
        start = end
    return pa.array(texts, pa.string())


def _spelled(ids: np.ndarray, pieces: Pieces) -> bytes:
    lengths = pieces.lengths[ids]
    return pieces.data[np.repeat(pieces.starts[ids], lengths) + ragged(lengths)].tobytes()


def encode(text: Column | str, pieces: Pieces) -> Column:
    """The piece ids of a text column, as array<int>."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Known()
        for texts in batches:
            yield from encoded_parts(texts, pieces, known)

    return F.arrow_udf(run, "array<int>")(text)


def encode_checked(text: Column | str, pieces: Pieces) -> Column:
    """The piece ids of a text column, and whether decoding them gives the text back, as struct<ids, round_trip>.

    One Python process does both, where :func:`decode` after :func:`encode` keeps two for each task.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Known()
        for texts in batches:
            at = 0
            for ids in encoded_parts(texts, pieces, known):
                given = texts.slice(at, len(ids)).fill_null("").cast(pa.string())
                at += len(ids)
                yield pa.StructArray.from_arrays([ids, pc.equal(decode_ids(ids, pieces), given)], ["ids", "round_trip"])

    return F.arrow_udf(run, "struct<ids: array<int>, round_trip: boolean>")(text)


def decode(ids: Column | str, pieces: Pieces) -> Column:
    """The text of a column of piece ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends = np.cumsum(np.nan_to_num(batch.value_lengths().to_numpy(zero_copy_only=False)))
            cuts = np.unique(ends // DECODED_IDS, return_index=True)[1].tolist() or [0]
            for low, high in zip(cuts, [*cuts[1:], len(batch)]):
                yield decode_ids(batch.slice(low, high - low), pieces)

    return F.arrow_udf(run, "string")(ids)
