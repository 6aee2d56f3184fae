"""Rules that keep or reject documents by what they look like and by how much they resemble trusted ones.

Documents that are too short or mostly repeat themselves fail.  For the rest,
single words and word pairs are hashed into buckets, and two multinomials
are estimated over them: one from trusted documents, one from the whole
corpus.  A document's score is the mean log ratio of the two over its own
words and pairs; below a fixed threshold it is rejected.

Everything runs as DataFrame expressions on whole texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
BUCKETS = 10_000
#: Documents whose mean log ratio is lower are rejected.
MIN_SCORE = -0.1
WINDOW = 8


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _joined(hashes: str, step: int) -> Column:
    """Each hash joined with the one ``step`` further on; the last ones stay single."""
    return F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _with_hashes(docs: DataFrame) -> DataFrame:
    """Replace ``_words`` by the hashes of all words (``_one``) and of each with its next (``_two``)."""
    docs = docs.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words")
    return docs.withColumn("_two", _joined("_one", 1))


def gram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """The log ratio of trusted to corpus probability of each bucket.

    The corpus counts cover all documents, the target's all those whose ids
    ``trusted`` lists.  Without any the weights are 0.  Both tables grow together, so
    they join by a sorted merge at every size.
    """
    target = trusted.select(F.col(id_col).alias("_id")).dropna().distinct().hint("merge")
    marked = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(
        target, F.col("_doc") == F.col("_id"), "left").select("_id", _words(F.col("_text")).alias("_words"))
    counts = _with_hashes(marked).select("_id", F.explode(F.concat("_one", "_two")).alias("gram")) \
        .groupBy(F.pmod("gram", F.lit(BUCKETS)).alias("bucket")).agg(F.count("*").alias("n"), F.count("_id").alias("target")).collect()
    total, chosen = sum(r["n"] for r in counts), sum(r["target"] for r in counts)
    weights = [0.0] * BUCKETS
    if chosen:
        for r in counts:
            # The corpus share smooths the target: a rare bucket says little.
            share = r["n"] / total
            weights[r["bucket"]] = math.log((r["target"] + 0.5 * share * BUCKETS) / (chosen + 0.5 * BUCKETS) / share)
    return weights


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Replace ``_two`` by ``n_repeat_words``: the words inside 8-word windows that occur twice or more in the text."""
    docs = docs.withColumn("_four", _joined("_two", 2)).drop("_two")
    docs = docs.withColumn("_eight", F.slice(_joined("_four", 4), 1, F.greatest(F.size("_four") - (WINDOW - 1), F.lit(0)))).drop("_four")
    # Only texts in which a window repeats need the places of the windows.
    repeats = F.size(F.array_distinct("_eight")) < F.size("_eight")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_eight")
    here = F.col("_sorted")
    docs = docs.withColumn("_starts", F.sort_array(F.transform(
        F.filter(here, lambda x, k: F.coalesce(x["h"] == F.get(here, k + 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(here, k - 1)["h"], F.lit(False))), lambda x: x["i"]))).drop("_sorted")
    starts = F.col("_starts")
    covered = F.aggregate(F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts")


def apply_rules(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text",
                min_words: int = 20, max_repeat_percent: int = 30, min_score: float = MIN_SCORE) -> DataFrame:
    """Return one row per document: its id, measures, score and verdict.

    - n_words, word_chars: words between white space and their characters
    - n_symbols: characters of ``#*$%&|<>``
    - n_dup_lines: lines with a word that equal an earlier line
    - n_repeat_words: words in 8-word windows found more than once
    - base_failed: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of them repeated
    - score: mean log ratio of trusted to corpus words and pairs, null without words
    - kept: not base_failed and a score of at least ``min_score``

    A null text counts as empty.
    """
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), _words(text).alias("_words"), F.split(text, "\n").alias("_lines"),
                       F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"))
    worded = F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.select(
        "doc_id", "_words", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.when(F.size(F.array_distinct("_lines")) < F.size("_lines"), F.size(worded) - F.size(F.array_distinct(worded)))
        .otherwise(0).cast("long").alias("n_dup_lines"))
    docs = _with_hashes(docs)

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda sum, h: sum + F.get(table, F.pmod(h, F.lit(BUCKETS)).cast("int")))

    docs = docs.withColumn("score", F.when(F.col("n_words") > 0, (total("_one") + total("_two")) / (2 * F.col("n_words")))).drop("_one")
    docs = _repeated_words(docs)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.coalesce(F.col("score") >= min_score, F.lit(False))).alias("kept"), "score")
