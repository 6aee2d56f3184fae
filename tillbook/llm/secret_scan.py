"""Secrets in documents, found through an inverted index of trigrams.

From each rule's pattern follows which three-character strings every match
holds.  An index lists, for each of these trigrams, the documents that hold
it; intersecting its lists leaves few candidates for most rules, and only
those are searched with the pattern.  A rule whose matches need no trigram,
such as long hexadecimal numbers, is searched in every text.

Everything runs as DataFrame expressions on whole texts.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import row_key

#: Strings that one stretch of a pattern may stand for before it is cut.
MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: Alternatives, each a set of trigrams of which all must be there.
Clause = frozenset[frozenset[str]]


def _strings(item: tuple) -> set[str] | None:
    """All strings that a part of a pattern stands for, or None if they are too many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        ways = [_joined(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1 and (once := _joined(value[2])) is not None:
        return once | {""}
    if kind is op.AT:
        return {""}
    return None


def _joined(items: list[tuple]) -> set[str] | None:
    out = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(out) * len(more) > MAX_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that every match fulfils, over lower-cased trigrams; none if no trigram is mandatory."""
    stretches, now = [], {""}
    for item in parser.parse(pattern):
        more = _strings(item)
        if more is None or len(now) * len(more) > MAX_STRINGS:
            stretches.append(now)
            now = more or {""}
        else:
            now = {a + b for a in now for b in more}
    clauses = set()
    for strings in [*stretches, now]:
        ways = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in ways:
            clauses.add(frozenset(w for w in ways if not any(o < w for o in ways)))
    return sorted(clauses, key=lambda c: sorted(map(sorted, c)))


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (trigram, doc_id): the documents that hold each trigram which the rules ask for."""
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for way in clause for t in way})
    low = docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col).alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in wanted)).cast("array<string>"))
    return low.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return (doc_id, kinds): the rules with mandatory trigrams whose query each document fulfils."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    terms = [(kind, c, w, len(way), t) for kind, clauses in queries.items() for c, clause in enumerate(clauses)
             for w, way in enumerate(sorted(clause, key=sorted)) for t in sorted(way)]
    asked = index.sparkSession.createDataFrame(terms, "kind string, clause int, way int, size int, trigram string")
    sizes = reduce(lambda out, k: out.when(F.col("kind") == k, len(queries[k])), queries, F.when(F.lit(False), 0))
    # The terms are as few as the rules; the lists are intersected per document.
    return index.distinct().join(F.broadcast(asked), "trigram").repartition("doc_id") \
        .groupBy("doc_id", "kind", "clause", "way", "size").count().where("count = size") \
        .groupBy("doc_id", "kind").agg(F.count_distinct("clause").alias("fulfilled")).where(F.col("fulfilled") == sizes) \
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule as structs (start, order, kind, end) in code points."""
    group = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                         group.alias("part"))
    span = "struct<start:int,order:int,kind:string,end:int>"
    spans = F.aggregate(
        F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.when(F.length(x["part"]) >= rule.min_chars, F.array_append(acc["spans"], F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end")))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, secrets) for every document.

    ``secrets`` lists structs (start, order, kind, end) by start, then by the
    order of the rules; positions count code points, ``end`` exclusive.
    Matches of one rule are leftmost and don't overlap; those whose group is
    too short are dropped after matching.  Null texts have none.  Null and
    repeated ids keep their rows, each with its own secrets.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")) \
        .withColumn("_key", row_key("doc_id", "_text"))
    likely = candidates(trigram_index(source, rules, "_key", "_text"), rules).withColumnRenamed("doc_id", "_key")
    joined = source.join(likely, "_key", "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    parts = []
    for order, rule in enumerate(rules):
        due = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.col("_text").rlike(rule.pattern)
        parts.append(F.when(due, _spans(F.col("_text"), rule, order)).otherwise(none))
    return joined.select("doc_id", F.sort_array(F.concat(*parts)).alias("secrets"))
