"""Runnable corpus jobs: each takes a session and a folder of Parquet tables and returns one row per document.

The tables are ``documents`` (doc_id, text, lang, ...), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).  Models are fitted on
a fixed share of the documents, told by a checksum of the id; the others are
marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import class_lm, collocations, decontaminate, language, line_dedup, pieces, quality_model, quality_rules, secret_scan, set_join, simhash, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """The id's checksum modulo ``divisor``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, resemblance to well-rated documents, and whether each document is kept."""
    docs = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.apply_rules(docs, quality_rules.gram_weights(docs, trusted))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.coalesce(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["order"] == order)).cast("long")

    counts = [count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex")]
    base = joined(F.filter("secrets", lambda s: s["order"] < 3))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of each text, their number, and whether decoding gives the text back."""
    model = pieces.load_pieces(model_file())
    docs = _table(spark, data_dir, "documents").select("doc_id", pieces.encode_checked("text", model).alias("encoded"))
    return docs.select("doc_id", "encoded.ids", F.size("encoded.ids").alias("n_ids"), "encoded.round_trip")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, its share, and all languages found in it."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    model = language.fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.detect_languages("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.languages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_remainder(4) != 2)
    model = quality_model.fit_quality(docs, labels)
    return docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), quality_model.quality_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_remainder(5) != 0)
    model = toxicity.fit_toxicity(docs, labels)
    return docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each text under a class-based model and under single-word frequencies."""
    docs = _table(spark, data_dir, "documents")
    model = class_lm.fit_classes(docs.where(_remainder(10) != 0))
    return class_lm.score_texts(docs, model).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text without the lines that repeat an earlier one, and how many those were."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(collocations.frequent_phrases(_table(spark, data_dir, "documents")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word triples each document has, and the smallest id of the group that shares nearly all of them."""
    return set_join.similar_documents(_table(spark, data_dir, "documents"))
