"""Clean a corpus for training: toxic documents, repeated lines, near duplicates and benchmark passages go, the rest is tokenized.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontaminate, line_dedup, pieces, simhash, toxicity
from tillbook.llm.jobs import model_file
from tillbook.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score("text", model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that repeat an earlier one; every document stays."""
    dropped = "_" * (1 + max(map(len, docs.columns)))  # a name that no column of the documents has
    cleaned = line_dedup.drop_repeated_lines(docs, count_col=dropped)
    return cleaned.withColumn("n_chars", F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and decode them again: (doc_id, ids, round_trip), the last telling if the text came back."""
    model = pieces.load_pieces(model_file())
    return docs.select("doc_id", pieces.encode_checked("text", model).alias("encoded")).select("doc_id", "encoded.ids", "encoded.round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared run folder and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
