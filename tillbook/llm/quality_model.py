"""A quality classifier: random-indexing word vectors, pooled per document, under a small calibrated network.

Every word has a fixed sparse random vector.  A word's meaning is the sum of
those of its neighbours over the whole corpus; words share a bounded number
of hashed rows.  A document is the mean of its words' vectors, and a network
with one hidden layer maps it to a probability, whose temperature is set on
labelled documents that the network was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.samples import bounded_sample
from tillbook.llm.text import ALPHANUMERIC, NOT_SPACE, Block, Tokens, blocks, hashes, split

ROWS = 4096
DIMENSIONS = 32
NEIGHBOURS = (1, 2)
#: At most so many labelled documents fit the network.
FIT_ROWS = 20_000
#: Words are runs of letters and digits, or of signs.
_KINDS = np.where(ALPHANUMERIC, 1, np.where(NOT_SPACE, 2, 0)).astype(np.uint8)
_REPEAT = ROWS  # the row of a word that equals the one before it


def _rows(block: Block) -> tuple[Tokens, np.ndarray]:
    """Words, and the vector row of each."""
    tokens = split(block, _KINDS)
    hashed = hashes(block, tokens)
    rows = (hashed >> np.uint64(52)).astype(np.int64)
    again = np.flatnonzero(hashed[1:] == hashed[:-1]) + 1
    rows[again[~np.isin(again, tokens.of_text)]] = _REPEAT
    return tokens, rows


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and signs of each row's random vector."""
    rng = np.random.default_rng(7)
    return rng.integers(0, DIMENSIONS, (2, ROWS + 1)), rng.choice([-1.0, 1.0], (2, ROWS + 1))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros((ROWS + 1) * DIMENSIONS)
    for batch in batches:
        for block in blocks(batch.column(0)):
            tokens, rows = _rows(block)
            text = tokens.text_of()
            for step in NEIGHBOURS:
                near = text[step:] == text[:-step]
                for word, other in ((rows[step:][near], rows[:-step][near]), (rows[:-step][near], rows[step:][near])):
                    for place, sign in zip(places, signs):
                        total += np.bincount(word * DIMENSIONS + place[other], sign[other], len(total))
    table = total.reshape(-1, DIMENSIONS).astype(np.int64)
    used = np.flatnonzero(table.any(1))
    yield pa.record_batch([pa.array(used.astype(np.int32)), *(pa.array(table[used, i]) for i in range(DIMENSIONS))],
                          ["row", *_names()])


def _names() -> list[str]:
    return [f"d{i}" for i in range(DIMENSIONS)]


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The unit vector of each hashed word row, from the neighbours in all texts; rows never seen are 0.

    Tasks sum up what they read, so one table of fixed size per task is shuffled and one reaches the driver.
    """
    sums = docs.select(text_col).mapInArrow(_gather, "row int, " + ", ".join(f"{n} long" for n in _names())) \
        .groupBy("row").agg(*(F.sum(n).alias(n) for n in _names())).toArrow()
    vectors = np.zeros((ROWS + 1, DIMENSIONS), np.float32)
    vectors[sums["row"].to_numpy()] = np.stack([sums[n].to_numpy() for n in _names()], 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words, then 1 if it has words and the logarithm of their number."""
    parts = [np.zeros((0, DIMENSIONS + 2), np.float32)]
    for block in blocks(texts, 1 << 20):
        tokens, rows = _rows(block)
        counts = np.diff(tokens.of_text)
        means, some = np.zeros((len(counts), DIMENSIONS + 2), np.float32), counts > 0
        if some.any():
            means[some, :DIMENSIONS] = np.add.reduceat(vectors[rows], tokens.of_text[:-1][some], axis=0) / counts[some, None]
        means[:, DIMENSIONS], means[:, DIMENSIONS + 1] = some, np.log1p(counts) / 10
        parts.append(means)
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """Word vectors, the network's layers and its temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((pooled - self.centre) / self.scale @ w + b) @ v + c


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_network(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, hidden: int = 16,
                rounds: int = 400, rate: float = 0.02) -> QualityModel:
    """Fit the two layers by Adam on four fifths of the rows and the temperature on the rest.

    Without rows of both labels the score is the share of label 1, or 0.5 without any.
    """
    rng = np.random.default_rng(11)
    width = pooled.shape[1]
    centre, scale = (pooled.mean(0), pooled.std(0) + 1e-3) if len(pooled) else (np.zeros(width), np.ones(width))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    layers = [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.array(np.log(share / (1 - share)))]
    model = QualityModel(vectors, centre, scale, layers)
    if len(set(labels.tolist())) < 2:
        return model
    x, held = (pooled - centre) / scale, np.arange(len(labels)) % 5 == 4
    fit_x, fit_y = x[~held], labels[~held]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, rounds + 1):
        w, b, v, c = layers
        inner = np.tanh(fit_x @ w + b)
        error = (_sigmoid(inner @ v + c) - fit_y) / len(fit_y)
        back = error[:, None] * v * (1 - inner ** 2)
        slopes = [fit_x.T @ back + 1e-4 * w, back.sum(0), inner.T @ error + 1e-4 * v, error.sum()]
        for i, slope in enumerate(slopes):
            first, second = moments[i]
            moments[i] = first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if held.any():
        logits, truth = model.logits(pooled[held]), labels[held]
        choices = np.geomspace(0.5, 8, 40)
        losses = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                label_col: str = "quality", fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit word vectors on all texts and the network on at most ``fit_rows`` labelled ones."""
    vectors = word_vectors(docs, text_col)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna()
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    rows = texts.join(bounded_sample(known, fit_rows, "_id"), F.col("_doc") == F.col("_id")) \
        .select("_id", "_label", F.arrow_udf(
            lambda texts: pa.FixedSizeListArray.from_arrays(pa.array(pool(texts, vectors).ravel()), DIMENSIONS + 2)
            .cast(pa.list_(pa.float32())), "array<float>")("_text").alias("pooled")).toArrow().sort_by("_id")
    pooled = rows["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS + 2).astype(np.float64)
    return fit_network(vectors, pooled, rows["_label"].to_numpy().astype(np.float64))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The calibrated probability that a text is good; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(_sigmoid(model.logits(pool(texts, model.vectors)) / model.temperature)),
                       "double")(text)
