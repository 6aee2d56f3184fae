"""Phrases whose words belong together, mined with a sample and its negative border.

Counting every phrase of a corpus is a shuffle larger than the corpus.  In
Toivonen's method a sample first proposes phrases that are likely frequent.
One pass over all texts then counts exactly every proposed phrase and the
negative border: phrases that were not proposed although both parts one word
shorter were.  A frequent phrase has only frequent parts, so if the border
holds no frequent phrase, none was missed.  If it does, those join the
proposed ones and another pass counts what they newly border on, until a pass
finds nothing more.  The sample decides how many passes it takes, never what
is found.

Phrases are hashes until they are known to be frequent; the number of words
stands in the lowest bits.  The phrase of no words counts all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.bitmaps import bit_filter, passes
from tillbook.llm.text import LOWER, Block, Tokens, blocks, grams, hashes, mix, ragged, split
from tillbook.session import run_folder

MAX_WORDS = 4
MIN_COUNT = 30
#: A candidate is part of a longer one that has this share (in percent) of its count.
PART_SHARE = 80
#: One text in so many proposes phrases, from this count in the sample on.
SAMPLE_STEP = 8
SAMPLE_COUNT = 2
UNKNOWN = "und"
SIZE_MASK = 7
#: Frequent phrases are spelled by the texts of one part in 64, those it lacks by the parts up to 4, and so on.  Spelled by all
#: texts at once, every phrase would be handed on by nearly every task.
SPELLED_BY = (1, 4, 16, 64)
#: A task hands on its counts when it holds this many phrases.
HELD = 500_000
#: Text that is looked at in one go; its phrases take many times its size.
TEXT_BYTES = 256 << 10

NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9]] = False
#: Bytes that end a piece of text: phrases don't go across.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True


def _words(block: Block, languages: list[str]) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, their hashes, the piece each stands in, and a number for the language of each."""
    tokens = split(block, NOT_BLANK & ~BREAKS)
    text = tokens.text_of()
    # neither number falls from word to word, so their sum is equal only within one piece of one text
    piece = np.concatenate([[0], np.cumsum(BREAKS[block.data])])[tokens.starts] + text
    codes = {name: xxhash.xxh64_intdigest(name) for name in set(languages)}
    return tokens, hashes(block, tokens, LOWER), piece, np.array([codes[x] for x in languages], np.uint64)[text]


def _phrases(words: np.ndarray, piece: np.ndarray, language: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases of ``size`` words that begin at each word, and which of them stay within a piece."""
    if not size:
        return (mix(language) & ~np.uint64(SIZE_MASK)).view(np.int64), np.ones(len(words), bool)
    count = max(0, len(words) - size + 1)
    key = mix(grams(words, size)[:count] ^ language[:count]) & ~np.uint64(SIZE_MASK) | np.uint64(size)
    return key.view(np.int64), piece[:count] == piece[size - 1:size - 1 + count]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _counted(batches: Iterator[pa.RecordBatch], phrases_of) -> Iterator[pa.RecordBatch]:
    """Count the phrases that ``phrases_of`` finds in each block, as (phrase, n)."""
    held, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def merged() -> pa.RecordBatch:
        return pa.record_batch(list(map(pa.array, _summed(*map(np.concatenate, zip(*held))))), ["phrase", "n"])

    for batch in batches:
        names = batch.column(1).to_pylist()
        for block in blocks(batch.column(0), TEXT_BYTES):
            _, words, piece, language = _words(block, names[block.first:block.last])
            held.append(np.unique(np.concatenate([held[0][0], *phrases_of(words, piece, language)]), return_counts=True))
            size += len(held[-1][0])
            if size > HELD:
                yield merged()
                held, size = held[:1], 0
    yield merged()


def _count_all(sizes: range, known: np.ndarray | None = None):
    """Count phrases of the given sizes; with the filter ``known``, only those whose two parts one word shorter pass it."""

    def phrases_of(words: np.ndarray, piece: np.ndarray, language: np.ndarray) -> Iterator[np.ndarray]:
        parts = np.ones(len(words) + 1, bool)
        for n in sizes:
            keys, inside = _phrases(words, piece, language, n)
            yield keys[inside & parts[:len(keys)] & parts[1:len(keys) + 1]] if n > 1 else keys
            if n and known is not None:
                parts = passes(known, keys)

    return lambda batches: _counted(batches, phrases_of)


def _count_border(max_words: int, known: np.ndarray, new: np.ndarray):
    """Count phrases of two words or more whose two parts pass ``known``, and at least one of them ``new``."""

    def phrases_of(words: np.ndarray, piece: np.ndarray, language: np.ndarray) -> Iterator[np.ndarray]:
        part, _ = _phrases(words, piece, language, 1)
        for n in range(2, max_words + 1):
            keys, inside = _phrases(words, piece, language, n)
            fresh = passes(new, part)
            at = np.flatnonzero(inside & (fresh[:len(keys)] | fresh[1:len(keys) + 1]))
            yield keys[at[passes(known, part[at]) & passes(known, part[at + 1])]]
            part = keys

    return lambda batches: _counted(batches, phrases_of)


def _spell(wanted: np.ndarray, max_words: int):
    """The words of phrases that pass the filter ``wanted``, once per task: it remembers 8 bytes for each phrase in its own texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            names = batch.column(1).to_pylist()
            for block in blocks(batch.column(0), TEXT_BYTES):
                tokens, words, piece, language = _words(block, names[block.first:block.last])
                keys, first, last = [], [], []
                for n in range(max_words + 1):
                    key, inside = _phrases(words, piece, language, n)
                    at = np.flatnonzero(inside & passes(wanted, key))
                    keys.append(key[at])
                    first.append(at)
                    last.append(at + n)
                keys, at = np.unique(np.concatenate(keys), return_index=True)
                new = seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys if len(seen) else np.ones(len(keys), bool)
                keys, first, last = keys[new], np.concatenate(first)[at[new]], np.concatenate(last)[at[new]]
                seen = np.sort(np.concatenate([seen, keys]), kind="stable")  # merges two sorted runs
                # the words again, each followed by one space
                lengths = tokens.ends - tokens.starts
                begins = np.concatenate([[0], np.cumsum(lengths + 1)])
                joined = np.full(begins[-1], 32, np.uint8)
                joined[np.repeat(begins[:-1], lengths) + ragged(lengths)] = LOWER[block.data[np.repeat(tokens.starts, lengths) + ragged(lengths)]]
                size = np.maximum(begins[last] - 1 - begins[first], 0)
                data = joined[np.repeat(begins[first], size) + ragged(size)]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                spelled = pa.StringArray.from_buffers(len(keys), pa.py_buffer(offsets), pa.py_buffer(data))
                of_word = np.array(names[block.first:block.last], object)[tokens.text_of()[first]]
                yield pa.record_batch([pa.array(keys), pa.array(of_word, pa.string()), spelled], ["phrase", "lang", "words"])

    return run


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, sample_step: int = SAMPLE_STEP,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Return (lang, words, size, n): every phrase of 1 to ``max_words`` words found ``min_count`` times or more in its language.

    ASCII letters are lower-cased; words end at spaces and tabs, and phrases at
    punctuation and line ends.  A null language is ``und``, a null text is
    empty.  The row with empty ``words`` counts all words of a language.
    """
    if not 1 < max_words < SIZE_MASK:
        raise ValueError(f"max_words must be from 2 to {SIZE_MASK - 1}")
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    folder = run_folder(spark, "phrases")

    def count(rows: DataFrame, name: str, at_least: int, how) -> DataFrame:
        counted = rows.mapInArrow(how, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
        counted.where((F.col("n") >= at_least) | (F.col("phrase").bitwiseAND(SIZE_MASK) == 0)).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def extensible(counted: DataFrame) -> np.ndarray:
        return bit_filter(counted.where(F.col("phrase").bitwiseAND(SIZE_MASK).between(1, max_words - 1)), "phrase")

    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_step)) == 0)
    known = extensible(count(sample, "sample", min(SAMPLE_COUNT, min_count), _count_all(range(1, max_words))))
    found = count(texts, "pass0", min_count, _count_all(range(max_words + 1), known))
    new, number = extensible(found) & ~known, 0
    while new.any():
        known, number = known | new, number + 1
        more = count(texts, f"pass{number}", min_count, _count_border(max_words, known, new))
        found, new = found.union(more), extensible(more) & ~known
    part, first, missing, spelled = F.pmod(F.xxhash64("text"), F.lit(SPELLED_BY[-1])), 0, found, []
    for end in SPELLED_BY:
        wanted = bit_filter(missing, "phrase")
        if spelled and not wanted.any():
            break
        words = texts.where((part >= first) & (part < end)).mapInArrow(_spell(wanted, max_words), "phrase long, lang string, words string")
        spelled.append(f"{folder}/spelled{end}")
        missing.join(words.dropDuplicates(["phrase"]), "phrase").write.parquet(spelled[-1])
        missing, first = missing.join(spark.read.parquet(spelled[-1]), "phrase", "left_anti"), end
    size = F.col("phrase").bitwiseAND(SIZE_MASK).cast("int").alias("size")
    return spark.read.parquet(*spelled).select("lang", "words", size, "n")


def _inner(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(phrases: DataFrame, top: int = 2000, part_share: int = PART_SHARE) -> DataFrame:
    """Rank the phrases of two words or more by how their count compares with those of their parts.

    Takes the result of :func:`frequent_phrases`.  Cutting a phrase after its
    first words leaves two parts with counts ``l`` and ``r``; the score is two
    millions of its own count ``a`` over their sum, rounded down, at the cut
    where that is lowest (the first of several).  A phrase inside a longer one
    that has ``part_share`` percent of its count or more is dropped.  Returns
    the first ``top`` of each language: lang, rank, phrase, a, l, r, n (all
    words of the language), score.
    """
    counted = phrases.where("size > 0").select("lang", "words", F.col("n").alias("count"))
    long = phrases.where("size > 1").select("lang", F.col("words").alias("phrase"), F.split("words", " ").alias("of"), "size", F.col("n").alias("a"))
    cuts = long.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", _inner(F.col("of"), F.lit(1), F.col("cut")).alias("left"),
        _inner(F.col("of"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    scored = cuts.join(counted.toDF("lang", "left", "l"), ["lang", "left"]).join(counted.toDF("lang", "right", "r"), ["lang", "right"])
    # integer division of decimals is exact where a product passes 64 bits
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    parts = long.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))) \
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1))) \
        .groupBy("lang", _inner(F.col("of"), F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    inside = F.lit(100).cast("decimal(3, 0)") * F.col("longer").cast("decimal(19, 0)") >= F.lit(part_share).cast("decimal(3, 0)") * F.col("a").cast("decimal(19, 0)")
    kept = lowest.join(parts, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~inside)
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", "n")
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
