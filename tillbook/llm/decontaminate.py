"""Benchmark passages in training documents, found by winnowed fingerprints and extended to whole spans.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased.  A benchmark item occurs in a document where ``window``
consecutive words of it do; an item with fewer words occurs where all of
them do.  Of every ``window - GRAM_WORDS + 1`` consecutive word grams the
smallest hash is kept, so any shared span of ``window`` words leaves the same
fingerprint on both sides.  The fingerprints are joined, and each hit is
extended word by word in both directions.  Short items join on the grams of
their whole length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import row_key
from tillbook.llm.text import ALPHANUMERIC, LOWER, blocks, grams, hashes, split, within_texts
from tillbook.session import run_folder

WINDOW = 13
GRAM_WORDS = 7
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    """The words of a text, A-Z lower-cased."""
    return WORD.findall((text or "").translate(_UPPER))


def winnow(words: np.ndarray, of_text: np.ndarray, window: int) -> np.ndarray:
    """Positions of the grams kept: the last of the smallest hashes among the grams of every window of words."""
    values = grams(words, GRAM_WORDS)
    if len(words) < window:
        return np.zeros(0, np.int64)
    count = len(words) - window + 1
    best, at = values[:count].copy(), np.arange(count)
    for j in range(1, window - GRAM_WORDS + 1):
        other = values[j:j + count]
        take = other <= best
        best[take] = other[take]
        at[take] = np.flatnonzero(take) + j
    return np.unique(at[within_texts(of_text, window)])


def _fingerprints(window: int, short: list[int], items: bool):
    """Per text its word count and fingerprints; texts shorter than the window give fingerprints as items only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                tokens = split(block, ALPHANUMERIC)
                words, counts = hashes(block, tokens, LOWER), np.diff(tokens.of_text)
                at = [winnow(words, tokens.of_text, window)]
                values = [grams(words, GRAM_WORDS)[at[0]]]
                for n in short:
                    fits = within_texts(tokens.of_text, n)
                    if items:
                        fits &= np.repeat(counts == n, counts)[:len(fits)]
                    at.append(np.flatnonzero(fits))
                    values.append(grams(words, n)[at[-1]] + np.uint64(n))
                at, values = np.concatenate(at), np.concatenate(values)
                order = np.argsort(at, kind="stable")
                at, values = at[order], values[order]
                cuts = pa.array(np.searchsorted(at, tokens.of_text).astype(np.int32))
                position = at - np.repeat(tokens.of_text[:-1], np.diff(np.searchsorted(at, tokens.of_text)))
                yield pa.record_batch([
                    batch.column(0).slice(block.first, block.last - block.first), pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(cuts, pa.array(values.view(np.int64))),
                    pa.ListArray.from_arrays(cuts, pa.array(position.astype(np.int32)))], ["id", "n_words", "prints", "places"])

    return run


def extend(document: list[str], item: list[str], hits: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """Extend hits (document position, item position) to the longest equal spans and keep those of a whole window."""
    need, spans, reached = min(window, len(item)), [], {}
    for d, i in sorted(hits):
        if reached.get(d - i, -1) > d:
            continue
        start, end, shift = d, d, i - d
        while start > 0 and start + shift > 0 and document[start - 1] == item[start + shift - 1]:
            start -= 1
        while end < len(document) and end + shift < len(item) and document[end] == item[end + shift]:
            end += 1
        reached[d - i] = end
        if end - start >= need > 0:
            spans.append((start, end))
    return spans


def _extend_all(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, document = None, []
        for batch in batches:
            out = []
            for row in range(len(batch)):
                doc, text, item_text, hits = (batch.column(i)[row].as_py() for i in (0, 2, 3, 4))
                if doc != last:
                    last, document = doc, words_of(text)
                out.append([{"start": s, "end": e} for s, e in
                            extend(document, words_of(item_text), [(h["at"], h["item_at"]) for h in hits], window)])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(out, SPANS)], ["doc_id", "item", "spans"])

    return run


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return (doc_id, item_id, spans) for each document and benchmark item that occurs in it.

    ``spans`` lists the matching word positions, end exclusive.  Items with
    equal words are compared once and all reported.  Null texts have no words.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    texts = items.select(F.xxhash64("text").alias("item"), "text").distinct()
    # Written down, so that Spark plans the join by the true size of the benchmark.
    folder = run_folder(spark, "benchmark")
    texts.select("item", "text").mapInArrow(_fingerprints(window, list(range(1, window)), True),
                                            "id long, n_words long, prints array<long>, places array<int>") \
        .select("id", "n_words", F.inline(F.arrays_zip("prints", "places"))) \
        .toDF("item", "item_words", "print", "item_at").write.parquet(folder)
    marks = spark.read.parquet(folder)
    short = sorted(r[0] for r in marks.where(F.col("item_words") < window).select("item_words").distinct().collect())
    kind = docs.schema["id"].dataType.simpleString()
    prints = docs.mapInArrow(_fingerprints(window, short, False),
                             f"id {kind}, n_words long, prints array<long>, places array<int>") \
        .select("id", F.inline(F.arrays_zip("prints", "places"))).toDF("doc_id", "print", "at")
    hits = prints.join(marks, "print").groupBy("doc_id", "item").agg(
        F.collect_set(F.struct("at", "item_at")).alias("hits"))
    pairs = hits.join(docs.toDF("doc_id", "doc_text"), "doc_id").join(texts.withColumnRenamed("text", "item_text"), "item") \
        .select("doc_id", "item", "doc_text", "item_text", "hits")
    found = pairs.mapInArrow(_extend_all(window), f"doc_id {kind}, item long, spans array<struct<start:int,end:int>>") \
        .where(F.size("spans") > 0)
    named = items.join(texts, "text").select("item", "item_id").distinct()
    return found.join(named, "item").select("doc_id", "item_id", "spans")


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words) for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(split(b, ALPHANUMERIC).of_text) for b in blocks(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(counts or [np.zeros(0)]).astype(np.int64))],
                                  ["doc_id", "n_words"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_hit: int = 20,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) for every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``item_ids`` lists the distinct items that occur, in order.  A document is
    contaminated when at least one in ``words_per_hit`` of its words is hit.  Null and
    repeated ids keep their rows, each with its own hits.
    """
    source = docs.select(F.struct(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key")).alias("row"), F.col(text_col).alias("text"))
    spans = benchmark_spans(source.select("row.key", "text"), benchmark, window, "key", "text", item_col, item_text_col)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_set("spans"))), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reached")),
        lambda acc, s: F.struct((acc["hit"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reached"]), F.lit(0))).alias("hit"),
                                F.greatest(acc["reached"], s["end"]).alias("reached")))
    by_doc = spans.groupBy(F.col("doc_id").alias("key")).agg(merged["hit"].cast("long").alias("n_hit"),
                                         F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return word_counts(source, "row", "text").select("doc_id.*", "n_words").join(by_doc, "key", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), "item_ids") \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_hit: int = 20,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the documents that are not contaminated, with all their columns."""
    source = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    bad = contamination(source, benchmark, window, words_per_hit, "key").where("contaminated").select(F.col("doc_id").alias("_bad"))
    return docs.join(bad, row_key(id_col, text_col) == bad["_bad"], "left_anti")
