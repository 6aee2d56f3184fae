"""Languages of a document as a mixture, inferred by expectation-maximisation.

A model holds the probability of every hashed byte trigram in each language.
Each word gives a likelihood per language, and a document is a mixture: its
language proportions are estimated by expectation-maximisation over its
words.  Of the mixtures of the strongest one, two, ... languages, the one
with the best likelihood less a penalty per language is the document's set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.text import LOWER, Block, Tokens, blocks, split

BUCKETS = 1 << 14
ROUNDS = 8
UNDETERMINED = "und"

#: Bytes of letters; digits and ASCII signs separate words.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class LanguageModel:
    """Languages in order, and each trigram bucket's log probability in each (a row per language)."""

    languages: list[str]
    log_probs: np.ndarray


def trigrams(block: Block) -> tuple[Tokens, np.ndarray]:
    """Words, and at each byte the bucket of the trigram that begins there; ``BUCKETS`` outside of words."""
    inside, n = LETTERS[block.data], len(block.data)
    now = np.where(inside, LOWER[block.data], 32).astype(np.uint32)
    ends = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    after, later = np.full(n, 32, np.uint32), np.full(n, 32, np.uint32)
    after[:-1] = now[1:]
    after[ends] = 32
    later[:-1] = after[1:]
    later[ends] = 32
    code = (now | after << np.uint32(8) | later << np.uint32(16)) * np.uint32(2654435761)
    return split(block, LETTERS), np.where(inside, code >> np.uint32(18), BUCKETS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for block in blocks(batch.column(0)):
            _, buckets = trigrams(block)
            of_text = np.diff(block.offsets)
            for language in set(languages[block.first:block.last]):
                own = np.repeat(languages[block.first:block.last] == language, of_text)
                totals[language] = totals.get(language, 0) + np.bincount(buckets[own], minlength=BUCKETS + 1)
    for language, counts in totals.items():
        used = np.flatnonzero(counts[:BUCKETS])
        yield pa.record_batch([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                               pa.array(counts[used])], ["language", "bucket", "n"])


def fit_languages(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Count trigrams per language over all rows with a text and a language.

    Only the summed counts reach the driver: at most ``BUCKETS`` numbers per language.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()
    counts = rows.mapInArrow(_count, "language string, bucket int, n long").groupBy("language", "bucket") \
        .agg(F.sum("n").alias("n")).toArrow()
    names = counts["language"].to_pylist()
    languages = sorted(set(names))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, names) if names else [], counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def _sums(values: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Sums over the words of each text, 0 without words."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[tokens.of_text[1:]] - total[tokens.of_text[:-1]]


def infer(block: Block, model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text (a column per language), and the size of its language set."""
    tokens, buckets = trigrams(block)
    words, n = np.diff(tokens.of_text), len(model.languages)
    if not len(tokens.starts) or not n:
        return np.zeros((len(words), n)), np.zeros(len(words), np.int64)
    likely = np.stack([np.add.reduceat(np.append(row, np.float32(0))[buckets], tokens.starts) for row in model.log_probs])
    likely = np.exp(likely - likely.max(0))
    text, seen = tokens.text_of(), np.maximum(words, 1)

    def maximise(shares: np.ndarray, rounds: int) -> np.ndarray:
        for _ in range(rounds):
            joint = likely * shares[:, text]
            joint /= joint.sum(0)
            shares = np.stack([_sums(row, tokens) for row in joint]) / seen
        return shares

    shares = maximise(np.full((n, len(words)), 1 / n), ROUNDS)
    rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    best, size, chosen = np.full(len(words), -np.inf), np.zeros(len(words), np.int64), np.zeros_like(shares)
    for k in range(1, n + 1):
        # a share of at least 1e-12 keeps words possible that none of the set explains
        subset = np.where(rank < k, shares, 0) + 1e-12
        subset /= subset.sum(0)
        fit = _sums(np.log((likely * subset[:, text]).sum(0)), tokens) - penalty * k * np.log(seen + 1)
        better = fit > best
        best[better], size[better] = fit[better], k
        chosen[:, better] = subset[:, better]
        if not better.any():
            break
    size[words == 0] = 0
    return chosen.T, size


def detect_languages(text: Column | str, model: LanguageModel, penalty: float = 2.0) -> Column:
    """A struct of a text's main language, its share, and the set of languages in order of their shares.

    A text that is null or has no letter is ``und`` with score 0 and an empty set.
    """

    def run(texts: pa.Array) -> pa.Array:
        main, scores, sets = [], [], []
        names = np.array(model.languages, object)
        for block in blocks(texts):
            shares, sizes = infer(block, model, penalty)
            order = np.argsort(-shares, axis=1, kind="stable")
            ascii_letters = np.concatenate([[0], np.cumsum((LOWER[block.data] > 96) & (LOWER[block.data] < 123))])
            plain = np.diff(ascii_letters[block.offsets]) > 0
            for i, size in enumerate(sizes):
                lettered = size and (plain[i] or any(map(str.isalpha, texts[block.first + i].as_py())))
                main.append(names[order[i, 0]] if lettered else UNDETERMINED)
                scores.append(min(1.0, float(shares[i, order[i, 0]])) if lettered else 0.0)
                sets.append(list(names[order[i, :size]]) if lettered else [])
        return pa.StructArray.from_arrays([pa.array(main, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(sets, pa.list_(pa.string()))], ["language", "score", "languages"])

    return F.arrow_udf(run, "language string, score double, languages array<string>")(text)
