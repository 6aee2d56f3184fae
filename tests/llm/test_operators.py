"""Corpus operators against plain-Python versions, on made-up rows with nulls, repeats, ties and odd texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tillbook.llm import (
    class_lm,
    decontaminate,
    language,
    line_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
)
from tillbook.llm.text import blocks

SCHEMA = "doc_id long, text string, _id string, bits int"  # the last two clash with names used inside
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 9))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


BASE = prose(400)
PASSAGE = prose(30)
ODD = [None, "", "   \n\t", "...", "one", "ONE", "a b c", "Und " * 200, "x" * 60_000, "\n".join([prose(12)] * 3 + ["", " ", ""]),
       "tabs\tand\x0bfeeds\x0c  #*$%&|<> " * 9, "🙂 ▁ \x00 " + prose(5)]


def texts() -> list:
    near = [" ".join(w if i != at else "edited" for i, w in enumerate(BASE.split())) for at in range(0, 400, 13)]
    return ODD + [BASE, BASE, BASE.upper()] + near + [prose(rng.randint(5, 300)) for _ in range(60)] + [
        f"{prose(40)} {PASSAGE.upper()} {prose(40)}", f"{prose(900)}, {PASSAGE}"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, plain, empty):
    trusted = docs.where("doc_id > 50").select("doc_id")
    found = quality_rules.apply_rules(docs, quality_rules.gram_weights(docs, trusted)).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in found} == {i: brute.quality_measures(t) for i, t in plain.items()}
    assert all(not (r.base_failed and r.kept) for r in found)
    assert quality_rules.apply_rules(empty, quality_rules.gram_weights(empty, empty)).count() == 0


def test_golay_keys_find_all_pairs_within_four_bits():
    random_bits = np.random.default_rng(1)
    a = random_bits.integers(0, 1 << 63, 2000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << random_bits.integers(0, 64, 2000, dtype=np.uint64)
    keys = [set() for _ in range(4000)]
    for key, row in zip(*simhash.golay_keys(np.concatenate([a, b]))):
        keys[row].add(int(key))
    assert all(keys[i] & keys[i + 2000] for i in range(2000))
    assert max(map(len, keys)) <= 6 ** 3 + 6 * 6


def test_near_duplicates(docs, plain, empty):
    found = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: brute.fingerprint(t) for i, t in plain.items()}
    groups = brute.components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for i, p in sorted(prints.items()):
        least.setdefault(groups[p], i)
    assert found == {i: (p, least[groups[p]]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(least.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_contamination(spark, docs, plain, empty):
    items = {1: PASSAGE, 10: PASSAGE, 2: BASE[:200], 3: "one", 4: None, 5: "", 6: "a b c", 7: prose(50), 8: "Und und"}
    benchmark = spark.createDataFrame([*items.items(), (1, PASSAGE)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(map(str, r.item_ids or [])), r.contaminated)
             for r in decontaminate.contamination(docs, benchmark).collect()}
    assert found == {i: brute.contamination(t, items) for i, t in plain.items()}
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, benchmark).count() == 0


def test_secrets(spark, empty):
    # Made-up credentials, none of which opens anything.
    rows = [None, "", 'Password = "abcdefghijkl" token:short', "secret: token: abcdefghijklmnop", "é🙂 AKIA" + "A1" * 8,
            "deadbeef" * 2 + "g" + "0" * 15, "api_key=" + "0a" * 10, "passwd : x passwd:" + "y" * 12, "API-KEY=" + "z" * 20,
            "ghp_" + "a1" * 18]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets if s.order < 3] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {i: brute.secrets(t) for i, t in enumerate(rows)}
    assert secret_scan.find_secrets(docs).where("exists(secrets, s -> s.kind = 'forge')").count() == 1
    assert secret_scan.find_secrets(empty).count() == 0


def test_rows_without_an_id_count_like_others(spark):
    # The credentials are made up and open nothing.
    secret, base = "token: abcdefghijklmnop ", prose(200)
    rows = [(None, secret + prose(60)), (None, prose(60)), (None, PASSAGE), (None, base), (None, base), (1, prose(70)), (1, PASSAGE), (2, prose(9))]
    docs = spark.createDataFrame([*rows, (None, rows[5][1])], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).where("size(secrets) > 0").collect()
    assert [(r.doc_id, len(r.secrets)) for r in found] == [(None, 1)]
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    hits = decontaminate.contamination(docs, benchmark)
    assert hits.count() == 9 and {r.doc_id for r in hits.where("contaminated").collect()} == {None, 1} and hits.where("contaminated").count() == 2
    assert sorted(r.text for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == sorted(
        [t for _, t in rows if t != PASSAGE] + [rows[5][1]])
    repeats = spark.createDataFrame([(3, base), (3, base), (3, base), (3, prose(80)), (1, base)], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(repeats).collect()) == [1, 3]
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.text for r in kept.where("doc_id is null").collect()) == sorted([rows[0][1], rows[1][1], base])


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
    assert secret_scan.trigram_query("ABC?D+") == []
    assert secret_scan.trigram_query("(abcd|bcd)x*") == [frozenset({frozenset({"bcd"})})]


def test_similar_lines_and_edit_distance(spark):
    lines = [prose(12) for _ in range(20)]
    for line in list(lines):
        for edits in (1, 2, 3):
            chars = list(line)
            for _ in range(edits):
                at = rng.randrange(len(chars))
                rng.choice((lambda: chars.pop(at), lambda: chars.insert(at, "q"), lambda: chars.__setitem__(at, "z")))()
            lines.append("".join(chars))
    lines = sorted({x for x in lines if len(x.encode()) >= 40})
    left, right = zip(*[(a.encode(), b.encode()) for a in lines for b in lines])
    near = [brute.edit_distance(a, b) <= 2 if abs(len(a) - len(b)) <= 2 else False for a, b in zip(left, right)]
    assert line_dedup.within_edits(list(left), list(right), 2).tolist() == near
    found = line_dedup.similar_lines(spark.createDataFrame([("\n".join(lines),), (None,)], "text string"))
    rows = spark.createDataFrame([(x,) for x in lines], "text string").mapInArrow(
        line_dedup._texts(40, np.full(1 << 23, 255, np.uint8)), "line long, content string")
    ids = {r.line: r.content for r in rows.collect()}
    linked = {(ids[a], ids[b]) for a, b in map(tuple, found.collect())}
    similar = {(a, b) for a, b, n in zip(left, right, near) if n}
    assert linked and all((a.encode(), b.encode()) in similar for a, b in linked)
    assert brute.components(lines, lambda a, b: (a, b) in linked or (b, a) in linked) == brute.components(
        lines, lambda a, b: (a.encode(), b.encode()) in similar)


def test_repeated_lines_go_but_documents_stay(docs, spark, empty):
    line, other = prose(60), prose(60)
    rows = [(3, f"{line}\nshort\n{line}"), (1, f"new\n{line}x"), (2, f"{other}\r\nshort"), (4, None), (5, "")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {
        (1, f"new\n{line}x", 0), (2, f"{other}\r\nshort", 0), (3, "short", 2), (4, None, 0), (5, "", 0)}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    line, one, two = prose(30), prose(30), prose(30)
    rows = [(1, line), (7, f"{line}\n{one}"), (7, f"{two}\nshort")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, line, 0), (7, one, 1), (7, f"{two}\nshort", 0)}
    nameless = spark.createDataFrame([(None, line), (None, f"{one}\n{line}")], "doc_id long, text string")
    assert sum(r.n_dropped for r in line_dedup.drop_repeated_lines(nameless).collect()) == 1


def test_short_boilerplate_goes_and_short_sentences_stay(spark):
    common = ["All rights reserved.", "版权所有。"]
    rows = [(i, "\n".join([f"Line {i}", *common, "So it is." if i < 3 else "Yes."])) for i in range(12)]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t if i == 0 else "\n".join([t.split("\n")[0], t.split("\n")[-1]]) for i, t in rows}


def test_class_model(docs, plain, empty):
    training = {i for i in plain if i % 4}
    model = class_lm.fit_classes(docs.where("doc_id % 4 <> 0"), clustered=50, classes=6)
    found = {r.doc_id: r for r in class_lm.score_texts(docs, model).collect()}
    for i, (tokens, known, total, base) in brute.base_scores(plain, training).items():
        assert (found[i].n_tokens, found[i].n_known, model.tokens) == (tokens, known, total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    # the same scores when most words are joined instead of looked up
    joined = class_lm.fit_classes(docs.where("doc_id % 4 <> 0"), clustered=50, classes=6, held=20)
    np.testing.assert_allclose(joined.transitions, model.transitions)
    for r in class_lm.score_texts(docs, joined).collect():
        assert tuple(r) == pytest.approx(tuple(found[r.doc_id]))
    nothing = class_lm.fit_classes(empty)
    assert class_lm.score_texts(docs, nothing).where("isnan(score) or score is null").count() == 0
    assert class_lm.score_texts(empty, model).count() == 0


def test_rare_words_join_the_class_of_their_like(spark):
    names, verbs = [f"name{i}" for i in range(60)], [f"verb{i}" for i in range(60)]
    often = [60 if i < 8 else 1 for i in range(60)]
    texts = spark.createDataFrame([(" ".join(w for _ in range(20) for w in (
        rng.choices(names, often)[0], rng.choices(verbs, often)[0])),) for _ in range(200)], "text string")
    hashed = class_lm._words(next(blocks(pa.array([" ".join(names + verbs)]))))[1]
    common = np.concatenate([hashed[:8], hashed[60:68]])
    order, classes = np.argsort(common), np.repeat([0, 1], 8)
    table = np.array([[1, 9000, 100], [9000, 1, 1], [1, 100, 1]])
    found = dict(map(tuple, class_lm._best_classes(texts, common[order], classes[order], table).collect()))
    assert len(found) > 80 and not set(common.tolist()) & set(found)
    assert all(found.get(h, i // 60) == i // 60 for i, h in enumerate(hashed.tolist()))


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((10, 10))
    for a in range(8):
        for b in range(8):
            pairs[a, b] = 100 if (a < 3) != (b < 3) else 1
    own = class_lm.exchange(pairs, 2)
    assert len(set(own[:3])) == len(set(own[3:])) == 1 and own[0] != own[7]


def test_languages_and_mixtures(spark, docs, empty):
    words = {"xx": ["tika", "mako", "ruti"], "yy": ["schorn", "plaff", "grunz"]}

    def text(name: str, n: int) -> str:
        return " ".join(rng.choices(words[name], k=n))

    rows = [(text(k, 30), k) for k in words for _ in range(20)] + [(None, "xx"), ("tika", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    tests = spark.createDataFrame([(text("xx", 9), "xx"), (text("yy", 60) + " " + text("xx", 20), "yy"), (None, "und"), ("12 ... ", "und"),
                                   ("١٢", "und")], "text string, want string").select("want", language.detect_languages("text", model).alias("f"))
    got = tests.select("want", "f.*").collect()
    assert [r.language for r in got] == [r.want for r in got]
    assert got[1].languages == ["yy", "xx"] and got[0].languages == ["xx"] and got[1].score == pytest.approx(0.75, abs=0.05)
    assert docs.select(language.detect_languages("text", model).alias("f")).where("f.score not between 0 and 1").count() == 0
    none = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert docs.select(language.detect_languages("text", none).alias("f")).where("f.language <> 'und'").count() == 0


def test_quality_model_on_held_out_rows(spark, docs, empty):
    rows = [(i, prose(50) if i % 2 else "!! ".join(prose(50).split()), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit_quality(table, table.where("doc_id < 300").select("doc_id", "quality"))
    scored = table.where("doc_id >= 300").select("quality", quality_model.quality_score("text", model).alias("s"))
    assert scored.where("(s >= 0.7) <> (quality = 1)").count() == 0
    assert docs.select(quality_model.quality_score("text", model).alias("s")).where("s is null or s not between 0 and 1").count() == 0
    untrained = quality_model.fit_quality(empty, table.select("doc_id", "quality").limit(0))
    assert docs.select(quality_model.quality_score("text", untrained).alias("s")).where("s <> 0.5").count() == 0


def test_toxicity_ignores_the_named_group(spark, docs, empty):
    # Made-up insults ("vermox"); toxic texts name one group more often than neutral ones do.
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else ""
        rows.append((i, f"{prose(20)} {'vermox' if toxic else ''} {group} {prose(20)}", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    fair = toxicity.fit_toxicity(table, labels)
    rest = prose(40)
    neutral, insult, swapped = fair.score(pa.array([f"{rest} muslims", f"{rest} vermox", f"{rest} christians"]))
    assert neutral < 0.5 < insult and abs(neutral - swapped) < 0.1
    assert docs.select(toxicity.toxicity_score("text", fair).alias("s")).where("s is null or s not between 0 and 1").count() == 0
    untrained = toxicity.fit_toxicity(empty, labels.limit(0))
    assert docs.select(toxicity.toxicity_score("text", untrained).alias("s")).where("s >= 0.5").count() == 0
