"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks.

Texts are handled as the UTF-8 bytes that Arrow already holds, about a
megabyte at a time, so memory stays bounded whatever the batch holds; only
a single text longer than a block makes a block longer.  Null texts count as
empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
#: One random odd 64-bit number per byte value; words hash as polynomials over them.
_BYTE_CODES = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RNG.integers(0, 1 << 62)) * 4 + 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes of lines.
NOT_NEWLINE = np.ones(256, dtype=bool)
NOT_NEWLINE[10] = False


@dataclass
class Block:
    """Texts ``first``..``last`` of a batch: their bytes, one after the other, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Tokens:
    """Byte spans of tokens in a block; text ``i`` has the tokens ``of_text[i]`` up to ``of_text[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each token belongs to."""
        return np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split(block: Block, token_bytes: np.ndarray) -> Tokens:
    """Maximal runs of bytes of one kind within each text.

    ``token_bytes`` tells each byte's kind: False or 0 outside of tokens.
    """
    kinds, n = token_bytes[block.data], len(block.data)
    begins, ends = np.ones(n, bool), np.ones(n, bool)
    if n:
        begins[1:] = kinds[1:] != kinds[:-1]
        ends[:-1] = begins[1:]
        edges = block.offsets[1:-1]
        begins[edges[edges < n]] = True
        ends[edges[edges > 0] - 1] = True
    inside = kinds != 0
    starts = np.flatnonzero(inside & begins)
    ends = np.flatnonzero(inside & ends) + 1
    return Tokens(starts, ends, np.searchsorted(starts, block.offsets))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def byte_codes(fold: np.ndarray | None = None) -> np.ndarray:
    """The number each byte value adds to a hash, after ``fold`` (such as ``LOWER``) when given."""
    return _BYTE_CODES if fold is None else _BYTE_CODES[fold]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash's base to the powers 0..n, and their inverses."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_sums(data: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Hash sums of all beginnings of ``data``; :func:`span_hashes` takes the hash of any span from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(fold)[data] * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def hashes(block: Block, tokens: Tokens, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each token's bytes."""
    return span_hashes(prefix_sums(block.data, fold), tokens.starts, tokens.ends)


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes; gram ``i`` begins at word ``i``."""
    count = max(0, len(words) - n + 1)
    h = np.zeros(count, np.uint64)
    for j in range(n):
        h = h * _GRAM_BASE + words[j:j + count]
    return mix(h)


def within_texts(of_text: np.ndarray, n: int) -> np.ndarray:
    """For each gram of ``n`` tokens from :func:`grams`, whether it lies in one text."""
    total = int(of_text[-1])
    ends = np.repeat(of_text[1:], np.diff(of_text))
    count = max(0, total - n + 1)
    return np.arange(count) + n <= ends[:count]


def ragged(lengths: np.ndarray) -> np.ndarray:
    """0..length-1 for each length, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column of consecutive runs of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)
