"""Repair of damaged conversations at the least cost, with one result per shared pattern of turns.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn.  Every turn can be kept, given the other role or deleted,
and empty turns can be inserted.  Which edits are cheapest depends only on the
sequence of roles and faults, and such sequences repeat a lot within a
conversation and between conversations.  So they are compressed as in
Re-Pair: frequent neighbours become one new symbol, again and again.  Each
symbol has one table with the least cost of its turns for every state before
and after them (a min-plus matrix), made from the tables of its two parts,
and the edits as a rope: pieces of text that point to the parts' own.

Of edits with equal cost the first in letter order counts.  Ropes need not be
spelled to compare them: those that begin in one state differ within their
first part, unless that ends in one state too.  An order number per table
entry therefore decides.

A conversation is cut into blocks of bounded length, and the tables of its
blocks are combined at the end, so one huge conversation is shared by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.text import ragged
from tillbook.session import run_folder

DELETE, REROLE, INSERT, KEEP_TRUNCATED = 2, 1, 5, 5
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state a turn of each role leads to, by state before: initials s, u, a and any other.
AFTER = {0: {EMPTY: SYSTEM}, 1: {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, 2: {USER: ASSISTANT}, 3: {}}
#: The role that an inserted or changed turn must have, as the state after it.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost and edits that end a conversation from each state.
CLOSING = {EMPTY: (0, ""), SYSTEM: (2 * INSERT, "UA"), USER: (INSERT, "A"), ASSISTANT: (0, "")}
#: Edits are written K (keep), D (delete), u and a (change the role to user or assistant), U and A (insert one).
LETTERS, AUDIT_LETTERS = "uaUA", "RRII"
#: Symbols of single turns: the role's initial, 4 more if the text is cut off, and one for turns that must go.
MUST_GO = 8
BLOCK_BITS = 10
FAR = 1 << 40
#: Turns whose patterns are compressed together.
BATCH_TURNS = 500_000


def _audit(edits: str) -> str:
    return edits.translate(str.maketrans(LETTERS, AUDIT_LETTERS))


def _single(symbol: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of one turn, insertions before it included, for each state before and after."""
    best = {}
    for before in range(4):
        state, cost, edits = before, 0, ""
        for _ in range(3):  # more insertions only lead back to a state already reached
            options = [(state, DELETE, "D")]
            if symbol != MUST_GO:
                extra = KEEP_TRUNCATED * (symbol >> 2)
                options.append((NEXT[state], REROLE + extra, "u" if NEXT[state] == USER else "a"))
                if state in AFTER[symbol & 3]:
                    options.append((AFTER[symbol & 3][state], extra, "K"))
            for after, more, letter in options:
                found = (cost + more, edits + letter)
                old = best.get((before, after))
                if old is None or (found[0], _audit(found[1])) < (old[0], _audit(old[1])):
                    best[before, after] = found
            state, cost, edits = NEXT[state], cost + INSERT, edits + ("U" if NEXT[state] == USER else "A")
    return best


class Grammar:
    """Symbols with their cost tables and ropes; symbols 0 to 8 are single turns, the others pairs of symbols."""

    def __init__(self) -> None:
        tables = [_single(symbol) for symbol in range(MUST_GO + 1)]
        self.cost = np.full((len(tables), 4, 4), FAR, np.int64)
        self.order = np.full((len(tables), 4, 4), 3, np.int64)
        self.spelled = {}
        for symbol, table in enumerate(tables):
            for (i, j), (cost, edits) in table.items():
                self.cost[symbol, i, j] = cost
                self.spelled[symbol, i, j] = edits
            for i in range(4):
                reached = sorted((j for j in range(4) if (i, j) in table), key=lambda j: _audit(table[i, j][1]))
                self.order[symbol, i, reached] = np.arange(len(reached))
        self.parts = np.zeros((len(tables), 2), np.int64)
        self.between = np.zeros((len(tables), 4, 4), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New symbols for pairs of symbols, with tables made from those of their parts."""
        a, b = self.cost[left][:, :, :, None], self.cost[right][:, None]  # pair, state before, between, after
        order = self.order[left][:, :, :, None]
        total = np.minimum(a + b, FAR)
        between = (total * 4 + order).argmin(2)
        cost = np.take_along_axis(total, between[:, :, None], 2)[:, :, 0]
        pair, before = np.arange(len(left))[:, None, None], np.arange(4)[None, :, None]
        first = self.order[left][pair, before, between] * 4 + self.order[right][pair, between, np.arange(4)[None, None]]
        rank = np.where(cost < FAR, first, 16).argsort(2, kind="stable").argsort(2, kind="stable")
        new = len(self.cost) + np.arange(len(left))
        self.cost, self.order = np.concatenate([self.cost, cost]), np.concatenate([self.order, rank])
        self.between = np.concatenate([self.between, between])
        self.parts = np.concatenate([self.parts, np.stack([left, right], 1)])
        return new

    def spell(self, symbol: int, before: int, after: int) -> str:
        """The edits behind one table entry."""
        out, rest = [], [(symbol, before, after)]
        while rest:
            s, i, j = rest.pop()
            if s <= MUST_GO:
                out.append(self.spelled[s, i, j])
            else:
                k = int(self.between[s, i, j])
                rest += [(int(self.parts[s, 1]), k, j), (int(self.parts[s, 0]), i, k)]
        return "".join(out)

    def compress(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One symbol for each sequence (of one turn or more).

        Each round replaces the pairs found at least half as often as the most
        frequent one.  Of overlapping pairs every second is replaced, from the first.
        """
        owner = np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols) > len(lengths):
            joined = np.flatnonzero(owner[1:] == owner[:-1])
            pairs, which, n = np.unique(symbols[joined] << 32 | symbols[joined + 1], return_inverse=True, return_counts=True)
            frequent = 2 * n >= n.max()
            chosen = frequent[which]
            at, which = joined[chosen], which[chosen]
            begins = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
            take = ragged(np.diff(np.append(begins, len(at)))) % 2 == 0
            at, which = at[take], which[take]
            new = np.zeros(len(pairs), np.int64)
            used = np.unique(which)
            new[used] = self.add(pairs[used] >> 32, pairs[used] & 0xFFFFFFFF)
            symbols = symbols.copy()
            symbols[at] = new[which]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return symbols


ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()),
         "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
#: What is known of a block: its first row and size, faults, first and last role, turn numbers, and its table.
BLOCK = {"first": "long", "turns": "int", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
         "initials": "array<int>", "low": "long", "high": "long", "distinct": "long", "cost": "array<long>", "order": "array<long>",
         "edits": "array<string>"}
#: What is known of a conversation; the last two columns tell which rows it has.
REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "edits": "string",
          "firsts": "array<long>", "turns": "array<int>"}
#: Marks in the codes of events: a blank turn, and that a turn is the first with its role and text.
BLANK, FIRST = 8, 16


def _patterns(grammar: Grammar, symbols: np.ndarray, lengths: np.ndarray) -> list[tuple]:
    """Cost, order and spelled edits of all table entries, for each sequence; equal sequences are worked out once."""
    data, ends = symbols.astype(np.uint8).tobytes(), np.cumsum(lengths).tolist()
    keys = [data[e - n:e] for e, n in zip(ends, lengths.tolist())]
    unique = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    roots = grammar.compress(np.frombuffer(b"".join(unique), np.uint8).astype(np.int64), np.array([len(k) for k in unique]))
    tables = []
    for root in roots.tolist():
        cost = grammar.cost[root]
        edits = [grammar.spell(root, i, j) if cost[i, j] < FAR else None for i in range(4) for j in range(4)]
        tables.append((cost.ravel().tolist(), grammar.order[root].ravel().tolist(), edits))
    return [tables[unique[key]] for key in keys]


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cost tables of blocks, from their sorted events."""
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(BATCH_TURNS, int(sizes.sum()) + BATCH_TURNS, BATCH_TURNS), "right")
        bounds = np.unique(np.concatenate([[0], cuts, [len(sizes)]]))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            part = batch.slice(low, high - low)
            events = part.column(1).flatten()
            at, code = events.field(0).to_numpy(), events.field(1).to_numpy()
            turn, dated = events.field(2).fill_null(0).to_numpy(), events.field(2).is_valid().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(part)), part.column(1).value_lengths().to_numpy())
            real = code < FIRST
            new = np.append(~real[1:], False)[real]  # a turn's mark as the first of its kind comes right behind it
            at, code, turn, dated, owner = (x[real] for x in (at, code, turn, dated, owner))
            initial, blank = code & 3, code >= BLANK
            duplicate = ~blank & ~new
            truncated = ~blank & ~duplicate & (code & 4 > 0)
            n = np.bincount(owner, minlength=len(part))
            begins = np.cumsum(n) - n
            same = owner[1:] == owner[:-1]
            legal = np.isin(initial[:-1] * 4 + initial[1:], [1, 6, 9])
            fresh = dated & np.concatenate([[True], ~same | (turn[1:] != turn[:-1]) | ~dated[:-1]])
            symbols = np.where(blank | duplicate, MUST_GO, code & 7)
            tables = _patterns(Grammar(), symbols, n)

            def total(x: np.ndarray, of: np.ndarray = owner) -> list[int]:
                return np.bincount(of, x, len(n)).astype(np.int64).tolist()

            last = begins + n - 1
            undated = np.array(total(~dated))  # they come first
            low_turn = [int(turn[b + u]) if u < m else None for b, u, m in zip(begins.tolist(), undated.tolist(), n.tolist())]
            high_turn = [int(turn[e]) if u < m else None for e, u, m in zip(last.tolist(), undated.tolist(), n.tolist())]
            rows = zip(at[begins].tolist(), n.tolist(), total(blank), total(duplicate), total(truncated), total(same & ~legal, owner[1:]),
                       zip(initial[begins].tolist(), initial[last].tolist()), low_turn, high_turn, total(fresh), *zip(*tables))
            kind = pa.struct([(name, ARROW[kind]) for name, kind in BLOCK.items()])
            yield pa.record_batch([part.column(0), pa.array([dict(zip(BLOCK, row)) for row in rows], kind)], ["conv", "block"])


def _whole(blocks: list[dict]) -> dict:
    """Faults and cheapest edits of a conversation from those of its blocks, in order."""
    out = {k: sum(b[k] for b in blocks) for k in ("blank", "duplicate", "truncated", "illegal")}
    distinct = sum(b["distinct"] for b in blocks)
    for one, next_one in zip(blocks, blocks[1:]):
        out["illegal"] += one["initials"][1] * 4 + next_one["initials"][0] not in (1, 6, 9)
        distinct -= one["high"] is not None and one["high"] == next_one["low"]
    turns = [b for b in blocks if b["low"] is not None]
    out["gaps"] = turns[-1]["high"] - turns[0]["low"] + 1 - distinct if turns else 0
    # the least cost from each state to the end, from the last block back
    rest = [[CLOSING[state][0] for state in range(4)]]
    for block in reversed(blocks):
        rest.append([min(block["cost"][4 * i + j] + rest[-1][j] for j in range(4)) for i in range(4)])
    state, edits = EMPTY, []
    out["cost"] = rest[-1][EMPTY]
    for block, after in zip(blocks, reversed(rest[:-1])):
        row = range(4 * state, 4 * state + 4)
        j = min(range(4), key=lambda j: (block["cost"][row[j]] + after[j], block["order"][row[j]]))
        edits.append(block["edits"][row[j]])
        state = j
    out["edits"] = "".join(edits) + CLOSING[state][1]
    return out | {"firsts": [b["first"] for b in blocks], "turns": [b["turns"] for b in blocks]}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_whole(blocks) for blocks in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), *(pa.array([r[name] for r in rows], ARROW[kind]) for name, kind in REPORT.items())], ["conv", *REPORT])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversations: its place, and the row it came from, if any."""
    for batch in batches:
        for i, (edits, firsts, turns) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
            letters = np.frombuffer(edits.encode(), np.uint8)
            inserted = (letters == ord("U")) | (letters == ord("A"))
            row = np.zeros(len(letters), np.int64)
            row[~inserted] = np.repeat(firsts, turns) + ragged(np.array(turns, np.int64))
            keep = np.flatnonzero(letters != ord("D"))
            letter = pa.array(letters[keep].view("S1").astype(str))
            yield pa.record_batch([pa.repeat(batch.column(0)[i], len(keep)), pa.array(keep), pa.array(row[keep], mask=inserted[keep]), letter],
                                  ["conv", "place", "row", "edit"])


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation and repair it at the least cost.

    Turns are taken in order of ``turn_col`` (a whole number; nulls first, equal
    ones by role and text).  Null roles and texts count as one space.  A turn's
    fault is the first of: blank; duplicate (role and text seen earlier);
    truncated (not ending in ``.``, ``!`` or ``?``).  Blank and duplicate turns
    must be deleted.  Keeping a turn costs nothing, another role 1, deleting 2,
    inserting an empty one 5, and a truncated turn that stays 5 more.

    Returns two tables.  The first has one row per id, null included: gaps (turn
    numbers missing in between), blank, duplicate, truncated, illegal (adjacent
    roles out of order), cost, and audit, the edits in order: Keep, Rerole,
    Delete, Insert.  The second holds the repaired turns: id, place (rising, with
    holes), role, text.  Both are empty for an empty table.
    """
    spark, folder = conversations.sparkSession, run_folder(conversations.sparkSession, "conversations")
    rows = conversations.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                                *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    # Sorted ranges split a huge conversation between tasks; its rows have consecutive numbers within each.
    order = ["conv", "turn", "role", "text"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    role = F.substring("role", 1, 1)
    initial = F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
    code = initial + F.when(end == "", BLANK).when(end.isin(".", "!", "?"), 0).otherwise(4)
    turns = rows.select("conv", "row", code.alias("code"), "turn")
    firsts = rows.groupBy("conv", "role", F.xxhash64("text"), F.hash("text")).agg(F.min("row").alias("row")) \
        .select("conv", "row", F.lit(FIRST).alias("code"), F.lit(None).cast("long").alias("turn"))
    kind = rows.schema["conv"].dataType.simpleString()
    blocks = turns.union(firsts).groupBy("conv", F.shiftright("row", BLOCK_BITS)) \
        .agg(F.sort_array(F.collect_list(F.struct("row", "code", "turn"))).alias("events")).select("conv", "events") \
        .mapInArrow(_tables, f"conv {kind}, block struct<{', '.join(f'{name}: {of}' for name, of in BLOCK.items())}>")
    blocks.groupBy("conv").agg(F.sort_array(F.collect_list("block")).alias("blocks")) \
        .mapInArrow(_reports, f"conv {kind}, {', '.join(f'{name} {of}' for name, of in REPORT.items())}").write.parquet(f"{folder}/reports")
    reports = spark.read.parquet(f"{folder}/reports")

    steps = reports.select("conv", "edits", "firsts", "turns").mapInArrow(_steps, f"conv {kind}, place long, row long, edit string")
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
    kept = steps.where("row is not null").join(rows.select("row", "role", "text"), "row") \
        .select("conv", "place", F.coalesce(new_role, "role").alias("role"), "text")
    inserted = steps.where("row is null").select("conv", "place", new_role.alias("role"), F.lit("").alias("text"))
    report = reports.select(F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                            F.translate("edits", LETTERS, AUDIT_LETTERS).alias("audit"))
    return report, kept.union(inserted).withColumnRenamed("conv", id_col)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        out = []
        for conv, role, text in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if digest is None or conv != current:
                if digest is not None:
                    out.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.record_batch([pa.array([c.as_py() for c, _ in out], batch.column(0).type), pa.array([d for _, d in out], pa.string())], ["conv", "sha256"])
        kind = batch.column(0).type
    if digest is not None:
        yield pa.record_batch([pa.array([current.as_py()], kind), pa.array([digest.hexdigest()])], ["conv", "sha256"])


def turn_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's turns as ``role:text`` lines: (id, sha256).

    A task reads its conversations turn by turn and holds none of them whole.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    return turns.repartition(id_col).sortWithinPartitions(id_col, "place").select(id_col, "role", "text") \
        .mapInArrow(_digests, f"conv {kind}, sha256 string").toDF(id_col, "sha256")
