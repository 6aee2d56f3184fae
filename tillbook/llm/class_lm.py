"""A class-based n-gram language model in the manner of Brown et al., and text scores from it.

The most frequent words are clustered into classes by exchange: each word
moves to the class that raises the likelihood of neighbouring classes most,
until a whole pass moves few.  Every other word then joins the class whose
words keep the most similar neighbours.  Words seen once say little about
their class; they share one more class with those never seen, whose neighbours
they stand for.  The end of a text is a class of its own.  A text's probability
is the product of the class transitions and of each word given its class.

Counts and classes cover the words of every training text and stay a table: the
frequent words, of bounded number, are looked up inside tasks, and the others
join by word.  How many are looked up changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.links import whole_runs
from tillbook.llm.text import LOWER, NOT_SPACE, Block, Tokens, blocks, hashes, split
from tillbook.session import run_folder

#: Words that are clustered by exchange, and classes for all words.
CLUSTERED_WORDS = 1500
CLASSES = 48
#: Words whose counts and classes are held inside tasks.
FREQUENT_WORDS = 100_000
SMOOTHING = 0.1
#: A task hands on its word counts when it holds this many.
HELD_WORDS = 1_000_000
#: Neighbour counts that a task turns into classes at a time.
CHOICE_BYTES = 1 << 20


def _words(block: Block) -> tuple[Tokens, np.ndarray]:
    tokens = split(block, NOT_SPACE)
    return tokens, hashes(block, tokens, LOWER).view(np.int64)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, values, len(keys)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    size = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _sum_by(*map(np.concatenate, zip(*held)))

    for batch in batches:
        for block in blocks(batch.column(0)):
            keys, n = np.unique(_words(block)[1], return_counts=True)
            held.append((keys, n))
            size += len(keys)
            if size > HELD_WORDS:
                held = [merged()]
                size = len(held[0][0])
                if size > HELD_WORDS // 2:
                    yield pa.record_batch(list(map(pa.array, held[0])), ["word", "n"])
                    held, size = [(keys[:0], n[:0])], 0
    yield pa.record_batch(list(map(pa.array, merged())), ["word", "n"])


def _neighbours(words: np.ndarray, classes: np.ndarray, tokens: Tokens, end: int, rest: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all tokens of a block, ends included, the class of the one before and its own."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1) if len(known) else np.zeros(len(words), np.int64)
    own = np.where(known[at] == words, classes[at], rest) if len(known) else np.full(len(words), rest)
    n = np.diff(tokens.of_text)
    stream = np.full(len(own) + len(n), end)
    keep = np.ones(len(stream), bool)
    keep[np.cumsum(n + 1) - 1] = False
    stream[keep] = own
    return np.concatenate([[end], stream[:-1]]), stream


def exchange(pairs: np.ndarray, classes: int, passes: int = 8) -> np.ndarray:
    """Cluster words 0..n-1 by their neighbour counts; the last two rows and columns are fixed classes of their own.

    Words start in classes by frequency rank.  Returns the class of each word.
    """
    n = len(pairs) - 2
    groups = min(classes, max(1, n))
    own = np.append(np.arange(n) % groups, [groups, groups + 1])
    pairs = pairs.astype(np.float64)

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    one = np.eye(groups + 2)[own]
    table = one.T @ pairs @ one
    to, come = pairs @ one, (one.T @ pairs).T  # counts of a word's next and previous classes
    for _ in range(passes):
        moves = 0
        for word in range(n):
            old, a, b, self_pair = own[word], to[word].copy(), come[word].copy(), pairs[word, word]
            a[old] -= self_pair
            b[old] -= self_pair
            rest = table.copy()
            rest[old] -= a
            rest[:, old] -= b
            rest[old, old] -= self_pair
            total_a, total_b = a.sum() + self_pair, b.sum() + self_pair
            rows, columns = rest.sum(1), rest.sum(0)
            # likelihood gained by each class when it takes the word
            corner = np.diag(rest)
            value = (gain(rest + a) - gain(rest)).sum(1) + (gain(rest + b[:, None]) - gain(rest)).sum(0)
            value += gain(corner + a + b + self_pair) - gain(corner + a) - gain(corner + b) + gain(corner)
            value -= gain(rows + total_a) - gain(rows) + gain(columns + total_b) - gain(columns)
            new = int(np.argmax(value[:groups]))
            if value[new] <= value[old] + 1e-6:
                continue
            moves += 1
            own[word] = new
            rest[new] += a
            rest[:, new] += b
            rest[new, new] += self_pair
            table = rest
            to[:, old] -= pairs[:, word]
            to[:, new] += pairs[:, word]
            come[:, old] -= pairs[word]
            come[:, new] += pairs[word]
        if moves <= n // 100:
            break
    return own[:n]


@dataclass
class ClassModel:
    """Class transitions and sizes, the frequent words, and where counts and classes of all words are stored."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    scales: np.ndarray
    words_path: str
    tokens: int
    distinct: int
    texts: int


def _pair_counts(texts: DataFrame, known: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` classes follows each other one, the last being the ends of texts.

    Words that are not ``known`` count as the class before the last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size ** 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                tokens, hashed = _words(block)
                before, now = _neighbours(hashed, classes, tokens, size - 1, size - 2, known)
                sums += np.bincount(before * size + now, minlength=len(sums))
        used = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(used), pa.array(sums[used])], ["pair", "n"])

    found = texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size ** 2)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _best_classes(texts: DataFrame, known: np.ndarray, classes: np.ndarray, table: np.ndarray) -> DataFrame:
    """Return (word, class) for words that are not ``known`` but have known neighbours.

    ``table`` counts the transitions between the known words' classes and text
    ends.  A word takes the class that shares the most information with its
    neighbours, the smallest of equal ones.
    """
    end = len(table) - 1
    shared = np.log(table * table.sum() / table.sum(1, keepdims=True) / table.sum(0, keepdims=True))
    weights = np.concatenate([shared[:, :end], shared.T[:, :end]])  # by class before, then by class after

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                tokens, hashed = _words(block)
                before, now = _neighbours(hashed, classes, tokens, end, -1, known)
                at = np.flatnonzero(now < 0)
                own = hashed[np.cumsum(now != end)[at] - 1]
                word, near = np.concatenate([own, own]), np.concatenate([before[at], np.where(now[at + 1] < 0, -1, now[at + 1] + end + 1)])
                word, near = word[near >= 0], near[near >= 0]
                order = np.lexsort((near, word))
                word, near = word[order], near[order]
                new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (near[1:] != near[:-1]))[:len(word)])
                yield pa.record_batch([pa.array(word[new]), pa.array(near[new].astype(np.int32)),
                                       pa.array(np.diff(np.append(new, len(word))).astype(np.int32))], ["word", "near", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, CHOICE_BYTES):
            word, near, n = (c.to_numpy() for c in part.columns)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            order = np.lexsort((near, word))  # sums don't depend on how rows arrived
            value = np.add.reduceat(weights[near[order]] * n[order, None], begins)
            yield pa.record_batch([pa.array(word[begins]), pa.array(np.argmax(value.round(9), axis=1).astype(np.int32))], ["word", "class"])

    return texts.mapInArrow(count, "word long, near int, n int").repartition("word").sortWithinPartitions("word") \
        .mapInArrow(choose, "word long, class int")


def _other_words(before: np.ndarray, now: np.ndarray, hashed: np.ndarray, tokens: Tokens, end: int) -> list[pa.Array]:
    """For each text of a block the words of class -1 in order, with the classes before and after each."""
    at = np.flatnonzero(now < 0)
    word = np.cumsum(now != end)[at] - 1
    cuts = pa.array(np.searchsorted(word, tokens.of_text).astype(np.int32))
    return [pa.ListArray.from_arrays(cuts, pa.array(values)) for values in
            (hashed[word], before[at].astype(np.int32), now[at + 1].astype(np.int32))]


OTHER_WORDS = "words array<long>, before array<int>, after array<int>"


def _placed(texts: DataFrame, words: DataFrame, rest: int) -> DataFrame:
    """Return (row, n, class, before, after) for each of the :func:`_other_words` of each ``row``.

    ``after`` is null where another such word follows, which then has this one before it.
    """
    found = texts.select("row", F.posexplode(F.arrays_zip("words", "before", "after")).alias("at", "here")) \
        .select("row", "at", F.col("here.words").alias("word"), "here.before", "here.after") \
        .join(words, "word", "left").withColumn("class", F.coalesce("class", F.lit(rest)))
    previous = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    return found.select("row", "n", "class", F.when(F.col("before") < 0, previous).otherwise(F.col("before")).alias("before"),
                        F.when(F.col("after") >= 0, F.col("after")).alias("after"))


def _other_pairs(texts: DataFrame, words: DataFrame, known: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """Class transitions from and to words that are not ``known``, whose classes are joined from ``words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                tokens, hashed = _words(block)
                before, now = _neighbours(hashed, classes, tokens, size - 1, -1, known)
                yield pa.record_batch(_other_words(before, now, hashed, tokens, size - 1), ["words", "before", "after"])

    path = run_folder(texts.sparkSession, "rare-words")
    texts.mapInArrow(run, OTHER_WORDS).where(F.size("words") > 0).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    steps = F.array(F.struct(F.col("before").alias("a"), F.col("class").alias("b")), F.struct(F.col("class").alias("a"), F.col("after").alias("b")))
    found = _placed(texts.sparkSession.read.parquet(path), words, size - 2).select(F.inline(steps)).where("b is not null") \
        .groupBy("a", "b").count().toArrow()
    pairs = np.zeros((size, size))
    pairs[found["a"].to_numpy(), found["b"].to_numpy()] = found["count"].to_numpy()
    return pairs


def fit_classes(docs: DataFrame, text_col: str = "text", clustered: int = CLUSTERED_WORDS, classes: int = CLASSES,
                held: int = FREQUENT_WORDS) -> ClassModel:
    """Count words and neighbours in all given texts and give every word a class.

    The ``clustered`` most frequent words make the classes, the others join them.
    Tasks hold the counts of ``held`` words; more of them need more memory and less shuffling.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    counts_path, path = run_folder(spark, "word-counts"), run_folder(spark, "word-classes")
    texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    known = np.sort(counts.orderBy(F.desc("n"), "word").limit(clustered).toArrow()["word"].to_numpy())
    m = len(known)
    rank = np.arange(m)
    pairs = _pair_counts(texts, known, rank, m + 2)
    ends = int(pairs[:, m + 1].sum())
    frequency = np.argsort(-pairs[:m].sum(1), kind="stable")
    own = np.empty(m, np.int64)
    own[frequency] = exchange(pairs[np.ix_(*[np.append(frequency, [m, m + 1])] * 2)], classes)
    k = int(own.max(initial=-1)) + 1

    one = np.eye(k + 2)[np.append(own, [k, k + 1])]
    among = np.delete(np.delete(one.T @ pairs @ one, k, 0), k, 1) + SMOOTHING  # without the words that have no class yet
    core = spark.createDataFrame(pa.table({"word": pa.array(known), "class": pa.array(own.astype(np.int32))}))
    chosen = _best_classes(texts, known, own, among).union(core) if k else core
    counts.join(chosen, "word", "left").select("word", "n", F.when(F.col("n") > 1, F.col("class")).alias("class")) \
        .fillna(k, "class").write.parquet(path)
    words = spark.read.parquet(path)
    sizes, distinct = np.zeros(k + 1), np.zeros(k + 1)
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[r["class"]], distinct[r["class"]] = r["n"], r["words"]
    top = words.orderBy(F.desc("n"), "word").limit(held).toArrow()
    order = np.argsort(top["word"].to_numpy())
    frequent, n, class_of = (top[c].to_numpy()[order] for c in ("word", "n", "class"))

    table = _pair_counts(texts, frequent, class_of, k + 3)  # words that are not held come before the ends here
    table = np.delete(np.delete(table, k + 1, 0), k + 1, 1)
    if distinct.sum() > len(frequent):
        table += _other_pairs(texts, words, frequent, class_of, k + 2)
    table += SMOOTHING
    # a word's share of its class; the last class keeps some for words never seen
    scales = np.log10(np.maximum(np.append(sizes[:k], sizes[k] + SMOOTHING * (distinct[k] + 1)), SMOOTHING))
    return ClassModel(frequent, n, class_of, np.log10(table / table.sum(1, keepdims=True)), scales,
                      path, int(sizes.sum()) + ends, int(distinct.sum()) + (ends > 0), ends)


def _item(values: np.ndarray, at: Column) -> Column:
    """The item of a constant array."""
    return F.get(F.split(F.lit(",".join(map(repr, values.ravel().tolist()))), ",").cast("array<double>"), at)


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every document.

    ``score`` is the log10 probability under the class model and
    ``base_score`` under single-word frequencies with additive smoothing.  The end of
    a text counts as a token; null texts are empty.  Rows that repeat an id
    are scored one by one.
    """
    spark = docs.sparkSession
    size = len(model.transitions)
    rest, end = size - 2, size - 1
    base_log = np.log10(model.counts + SMOOTHING)
    base_scale = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    end_log = float(np.log10(model.texts + SMOOTHING))
    emissions = np.log10(model.counts + SMOOTHING * (model.classes == rest)) - model.scales[model.classes]
    steps = np.pad(model.transitions, (0, 1))  # steps from or to class -1 are added later

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                tokens, hashed = _words(block)
                texts = len(block.offsets) - 1
                text, n = tokens.text_of(), np.diff(tokens.of_text)
                before, now = _neighbours(hashed, model.classes, tokens, end, -1, model.words)
                moves = np.bincount(np.repeat(np.arange(texts), n + 1), steps[before, now], texts)
                at = np.minimum(np.searchsorted(model.words, hashed), max(0, len(model.words) - 1))
                known = model.words[at] == hashed if len(model.words) else np.zeros(len(hashed), bool)
                sums = [np.bincount(text[known], v[at[known]], texts) for v in (base_log, emissions)]
                yield pa.record_batch([
                    batch.column(0).slice(block.first, texts), pa.array(n + 1), pa.array(np.bincount(text[known], minlength=texts) + (model.texts > 0)),
                    pa.array(sums[0] + end_log - (n + 1) * base_scale), pa.array(moves + sums[1]), *_other_words(before, now, hashed, tokens, end)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "words", "before", "after"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    path = run_folder(spark, "text-scores")
    source.mapInArrow(look_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, {OTHER_WORDS}") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    local = spark.read.parquet(path)
    n, own = F.coalesce("n", F.lit(0)), F.col("class")
    move = _item(model.transitions, F.col("before") * size + own) \
        + F.coalesce(_item(model.transitions, own * size + F.col("after")), F.lit(0.0))
    others = _placed(local, spark.read.parquet(model.words_path), rest).groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(n + SMOOTHING)).alias("more_base"),
        F.sum(move + F.log10(n + F.when(own == rest, SMOOTHING).otherwise(0.0)) - _item(model.scales, own)).alias("more"))
    return local.drop("words", "before", "after").join(others, "row", "left").select(
        "doc_id", "n_tokens", *((F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in
                                (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more"))))
