"""Set joins, conversation repair and phrase mining against plain-Python versions, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import brute
from tests.llm.test_operators import SCHEMA, prose, texts
from tillbook.llm import collocations, conversations, links, set_join

rng = random.Random(11)


def edited(text: str, n: int) -> str:
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def test_similar_documents(spark):
    long, short = prose(700), prose(12)
    made = texts() + [edited(long, n) for n in range(1, 14) for _ in range(4)] + [edited(short, n % 2) for n in range(8)] + [short + " " + prose(1) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(made)], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(docs).collect()}
    assert found == brute.similar_groups(dict(enumerate(made)))
    assert set_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_documents_without_or_with_repeated_ids(spark):
    rows = [(None, prose(30), "x", 0), (4, None, "x", 0), (4, "a b", "x", 0), (5, "A  b", "x", 0)]
    found = set_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 28, None), (4, 0, 4), (4, 1, 4), (5, 1, 4)], key=str)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(set_join, "CELL_TOKENS", 3000)
    base = prose(200)
    made = [edited(base, n % 5) for n in range(70)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(made)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(docs).collect()}
    assert found == brute.similar_groups(dict(enumerate(made)))


def test_segments_find_all_similar_sets():
    hashes = np.random.default_rng(3)
    for size in (9, 10, 19, 40, 333, 4000):
        a = hashes.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for drop in range(size // 10 + 1):
            b = a[drop:]
            if 100 * len(b) < 90 * size:
                continue
            found = np.concatenate([np.sort(a), np.sort(b)])
            keys, marks, owner = set_join.segment_keys(found, np.array([0, size, size + len(b)]), 90)
            mine = dict(zip(keys[owner == 0].tolist(), marks[owner == 0]))
            assert any((mine[k] ^ m).bit_count() <= k & 7 for k, m in zip(keys[owner == 1].tolist(), marks[owner == 1]) if k in mine)


def test_run_links_connect_what_all_pairs_connect():
    marks = np.random.default_rng(5).integers(0, 64, 200).astype(np.uint64)
    keys = np.sort(np.random.default_rng(6).integers(0, 9, 200))
    low, high = links.run_links(keys, lambda a, b: np.bitwise_count(marks[a] ^ marks[b]) <= 1)
    assert len(low) < 200
    near = set(zip(low.tolist(), high.tolist())) | set(zip(high.tolist(), low.tolist()))
    assert brute.components(range(200), lambda a, b: (a, b) in near) == brute.components(
        range(200), lambda a, b: keys[a] == keys[b] and int(marks[a] ^ marks[b]).bit_count() <= 1)


TURNS = "conv_id string, turn int, role string, text string, place int"


def made_up_turns() -> list:
    """Chat turns invented for the test, many of them faulty."""
    said = ["Hello.", "Hello.", "Yes!", "cut off", "", " \t", None, "Why?  ", "So\n", "…", "No."]
    rows = [("long", i // 3 if i % 50 else None, rng.choice(["user", "assistant", "system", None]), f"{rng.choice(said)} {i % 97}.") for i in range(900)]
    for c in range(120):
        rows += [(str(c) if c else None, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(said))
                 for _ in range(rng.randint(1, 9))]
    return [(*r, 1) for r in rows]


@pytest.mark.parametrize("bits", [2, 10])
def test_conversation_repair(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    rows = made_up_turns()
    report, turns = conversations.repair(spark.createDataFrame(rows, TURNS).repartition(4))
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((turn, role, text))
    expected = {conv: brute.repair(own) for conv, own in expected.items()}
    assert {r.conv_id: tuple(r[1:]) for r in report.collect()} == {conv: found[:-1] for conv, found in expected.items()}
    repaired = defaultdict(list)
    for r in turns.orderBy("place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: found[-1] for conv, found in expected.items() if found[-1]}
    digests = {conv: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in own).encode()).hexdigest() for conv, own in repaired.items()}
    assert {r.conv_id: r.sha256 for r in conversations.turn_digests(turns).collect()} == digests


def test_conversation_repair_without_rows(spark):
    report, turns = conversations.repair(spark.createDataFrame([], TURNS))
    assert report.count() == turns.count() == conversations.turn_digests(turns).count() == 0


PHRASES = "text string, lang string, phrase int, n string"


@pytest.mark.parametrize("step", [1, 3, 1000])
def test_collocations(spark, step):
    """A sample of any size, even an empty one, gives the same phrases."""
    words = [prose(1) for _ in range(12)]
    fixed = ["New  York\tCity", "new york city hall", "a a a a a"]
    rows = [(" ".join(rng.choices(words + fixed, k=rng.randint(1, 40))).replace("b ", ", "), rng.choice(["en", "de", None])) for _ in range(250)]
    rows += [(None, "en"), ("", None), (" \t.,", "fr"), ("x" * 3000, "en")]
    phrases = collocations.frequent_phrases(spark.createDataFrame([(*r, 1, "") for r in rows], PHRASES), 8, sample_step=step)
    assert sorted(map(tuple, collocations.collocations(phrases, 50).collect())) == sorted(brute.collocations(rows, 8, top=50))


def test_collocations_without_rows(spark):
    assert collocations.collocations(collocations.frequent_phrases(spark.createDataFrame([], PHRASES))).count() == 0


def test_phrases_are_not_spelled_by_every_task(spark, monkeypatch):
    # Made-up texts that all hold the same phrases, dealt to 16 tasks.
    texts = spark.range(640).selectExpr("concat('one two three. text', id) as text", "'en' as lang").repartition(16).localCheckpoint()
    spelled, spell = spark.sparkContext.accumulator(0), collocations._spell

    def counted(*args):
        def run(batches):
            for batch in spell(*args)(batches):
                spelled.add(len(batch))
                yield batch

        return run

    monkeypatch.setattr(collocations, "_spell", counted)
    found = collocations.frequent_phrases(texts)
    assert {r.words for r in found.collect()} == {"", "one", "two", "three", "one two", "two three", "one two three"}
    assert spelled.value < 16 * 7
