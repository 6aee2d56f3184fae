"""A toxicity classifier that does not react to which group a text names.

Features are the presence of words and of word beginnings.  A logistic
regression is fitted on labelled documents; for each document that names a
group, a counterfactual copy swaps the group terms, and the difference of
both scores is penalised.  Neutral mentions of groups that happen to be
frequent in toxic texts therefore don't raise the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.samples import bounded_sample
from tillbook.llm.text import ALPHANUMERIC, LOWER, Block, Tokens, blocks, prefix_sums, span_hashes, split

#: Terms that name a group of people; the terms of one line swap in a circle.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "natives"), ("young", "old"), ("deaf", "blind", "disabled"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
BEGINNINGS = (4, 5, 6)
FIT_ROWS = 20_000
FEATURES = 4096
MIN_DOCUMENTS = 5


def _hash_terms(terms: list[str]) -> np.ndarray:
    """For each term the hashes of its features: the word, then its beginnings (0 where it is too short)."""
    block = next(blocks(pa.array(terms)), None)
    return features(block, split(block, ALPHANUMERIC)) if block else np.zeros((0, 1 + len(BEGINNINGS)), np.uint64)


def features(block: Block, tokens: Tokens) -> np.ndarray:
    """A row per word: its hash, then those of its beginnings, 0 where the word is too short."""
    sums = prefix_sums(block.data, LOWER)
    columns = [span_hashes(sums, tokens.starts, tokens.ends)]
    for n in BEGINNINGS:
        ends = tokens.starts + n
        columns.append(np.where(ends <= tokens.ends, span_hashes(sums, tokens.starts, np.minimum(ends, tokens.ends)) + np.uint64(n), 0))
    return np.stack(columns, 1)


@dataclass
class Swaps:
    """Identity terms by sorted hash, and the features of the term that each swaps with."""

    hashes: np.ndarray
    partners: np.ndarray

    @classmethod
    def of(cls, groups: tuple[tuple[str, ...], ...]) -> Swaps:
        terms = [t for g in groups for t in g]
        partner = {t: g[(i + 1) % len(g)] for g in groups for i, t in enumerate(g)}
        own = _hash_terms(terms)[:, 0]
        order = np.argsort(own)
        return cls(own[order], _hash_terms([partner[t] for t in terms])[order])

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features with every identity term swapped, and which words were."""
        at = np.minimum(np.searchsorted(self.hashes, rows[:, 0]), max(0, len(self.hashes) - 1))
        hit = self.hashes[at] == rows[:, 0] if len(self.hashes) else np.zeros(len(rows), bool)
        return np.where(hit[:, None], self.partners[at] if len(self.hashes) else rows, rows), hit


def _distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, in order."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return text[new], values[new]


def _all_present(rows: np.ndarray, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature hash."""
    text, values = np.repeat(tokens.text_of(), rows.shape[1]), rows.ravel()
    return _distinct(text[values != 0], values[values != 0])


def _known_present(rows: np.ndarray, tokens: Tokens, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and place among the sorted ``known`` features."""
    at = np.searchsorted(known, rows)
    word, column = np.nonzero(np.append(known, np.uint64(0))[at] == np.where(rows, rows, 1))
    return _distinct(tokens.text_of()[word], at[word, column])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = np.asarray(batch.column(1).to_numpy(zero_copy_only=False))
        for block in blocks(batch.column(0)):
            tokens = split(block, ALPHANUMERIC)
            text, values = _all_present(features(block, tokens), tokens)
            values, which, n = np.unique(values, return_inverse=True, return_counts=True)
            toxic = np.bincount(which, labels[block.first + text], len(values)).astype(np.int64)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(toxic)], ["feature", "n", "toxic"])


@dataclass
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        parts = [np.zeros(0)]
        for block in blocks(texts):
            tokens = split(block, ALPHANUMERIC)
            text, at = _known_present(features(block, tokens), tokens, self.features)
            parts.append(self.bias + np.bincount(text, self.weights[at], len(block.offsets) - 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30)))


def _dot(weights: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    at, rows, n = lists
    return np.bincount(rows, weights[at], n)


def fit_weights(known: np.ndarray, own: list[list[int]], swapped: list[list[int] | None], labels: np.ndarray,
                fairness: float = 4.0, ridge: float = 2e-5, rounds: int = 500, rate: float = 0.1) -> ToxicityModel:
    """Logistic regression over lists of present features, by Adam, that penalises score changes under swaps.

    Without documents of both labels the score is the share of toxic ones, or 0 without any document.
    """
    n = len(own)
    share = (labels.sum() + 0.5) / (n + 1) if n else 1e-3
    weights, bias = np.zeros(len(known)), float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(known, weights, bias)

    def sparse(lists: list[list[int]], rows: np.ndarray) -> list[np.ndarray]:
        sizes = np.array([len(x) for x in lists], np.int64)
        return [np.array([v for x in lists for v in x], np.int64), np.repeat(rows, sizes), n]

    changed = np.array([i for i, x in enumerate(swapped) if x is not None], np.int64)
    x, before, after = sparse(own, np.arange(n)), sparse([own[i] for i in changed], changed), sparse([swapped[i] for i in changed], changed)
    m1, m2 = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-np.clip(_dot(weights, x) + bias, -30, 30))) - labels) / n
        slope = np.bincount(x[0], error[x[1]], len(known)) + ridge * weights
        if len(changed):
            moved = fairness * (_dot(weights, before) - _dot(weights, after)) / len(changed)
            slope += np.bincount(before[0], moved[before[1]], len(known)) - np.bincount(after[0], moved[after[1]], len(known))
        slope = np.append(slope, error.sum())
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.999 * m2 + 0.001 * slope ** 2
        change = rate * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.999 ** step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - float(change[-1])
    return ToxicityModel(known, weights, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic",
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``fit_rows`` labelled documents.

    The features are the ``FEATURES`` whose presence tells most about the
    label, and those of the identity terms.
    """
    swaps = Swaps.of(identity_terms)
    labelled = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna()
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    rows = texts.join(bounded_sample(labelled, fit_rows, "_id"), F.col("_doc") == F.col("_id")).select("text", "_label", "_id")
    counts = rows.select("text", "_label").mapInArrow(_count, "feature long, n long, toxic long") \
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= MIN_DOCUMENTS)
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("_label"), F.lit(0)).alias("toxic")).first()
    share = totals["toxic"] / max(1, totals["n"])
    strength = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt("n")
    best = counts.orderBy(strength.desc(), "feature").limit(FEATURES).select("feature").toArrow()["feature"].to_numpy()
    own_terms = _hash_terms([t for g in identity_terms for t in g]).ravel()
    known = np.unique(np.concatenate([best.view(np.uint64), own_terms[own_terms != 0]]))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                tokens, n = split(block, ALPHANUMERIC), len(block.offsets) - 1
                found = features(block, tokens)
                other, hit = swaps.apply(found)
                lists = []
                for values in (found, other):
                    text, at = _known_present(values, tokens, known)
                    lists.append(np.split(at, np.searchsorted(text, np.arange(1, n))))
                named = np.bincount(tokens.text_of()[hit], minlength=n) > 0
                kind = pa.list_(pa.int32())
                yield pa.record_batch([batch.column(i).slice(block.first, n) for i in (2, 1)] + [
                    pa.array(lists[0], kind), pa.array([x if y else None for x, y in zip(lists[1], named)], kind)],
                    ["id", "label", "own", "swapped"])

    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(present, f"id {kind}, label int, own array<int>, swapped array<int>").toArrow().sort_by("id")
    return fit_weights(known, found["own"].to_pylist(), found["swapped"].to_pylist(), found["label"].to_numpy().astype(np.float64))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(text)
