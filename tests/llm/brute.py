"""Plain-Python versions of the corpus operators' exact results, to test against."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

LOWER = {c: c + 32 for c in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def quality_measures(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    words = SPACED.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    covered = {i + j for found in windows.values() if len(found) > 1 for i in found for j in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered),
            n < 20 or 100 * len(covered) > 30 * n)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    words = SPACED.findall((text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> dict:
    """Each node's smallest reachable node, by comparing all pairs."""
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    order = sorted(label)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {n: root(n) for n in order}


def contamination(text: str | None, items: dict, window: int = 13) -> tuple:
    """(n_words, n_hit, item ids sorted as strings, contaminated)"""
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    places = defaultdict(list)
    hit, found = set(), []
    cache: dict[int, dict] = {}
    for item, item_text in items.items():
        own = ALPHANUMERIC.findall((item_text or "").translate(LOWER))
        if not own:
            continue
        size = min(window, len(own))
        if size not in cache:
            places = defaultdict(list)
            for i in range(len(words) - size + 1):
                places[tuple(words[i:i + size])].append(i)
            cache[size] = places
        starts = [i for j in range(len(own) - size + 1) for i in cache[size].get(tuple(own[j:j + size]), ())]
        if starts:
            found.append(str(item))
            hit.update(i + j for i in starts for j in range(size))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


SECRETS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)


def secrets(text: str | None) -> list[str]:
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, least) in enumerate(SECRETS)
             for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [span for *_, span in sorted(found)]


def digest(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def base_scores(texts: dict, training: set) -> dict:
    """Per id (n_tokens, n_known, training tokens, score under single-word frequencies)"""
    tokens = {i: [*SPACED.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i in training for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    return {i: (len(own), sum(counts[w] > 0 for w in own), total,
                sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)) for i, own in tokens.items()}


def edit_distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar_groups(texts: dict, percent: int = 90) -> dict:
    """Per id (number of distinct word triples, smallest id that links lead to)"""
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    labels = components(list(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0)
    return {i: (len(sets[i]), labels[i]) for i in sets}


NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def repair(rows: list) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) of a conversation's (turn, role, text) rows"""
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda v: (*v[:2], v[2].encode(), v[3].encode()))
    best, seen, faults = {"": (0, "", ())}, set(), Counter()

    def better(table: dict, state: str, cost: int, audit: str, turns: tuple) -> None:
        if state not in table or (cost, audit) < table[state][:2]:
            table[state] = cost, audit, turns

    def insert(table: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit, turns) in list(table.items()):
                role = NEXT_ROLE[state]
                better(table, role, cost + 5, audit + "I", (*turns, (ROLES[role], "")))
        return table

    for _, _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        after = {}
        for state, (cost, audit, turns) in insert(best).items():
            better(after, state, cost + 2, audit + "D", turns)
            if fault in ("blank", "duplicate"):
                continue
            cost, other = cost + 5 * (fault == "truncated"), NEXT_ROLE[state]
            better(after, other, cost + 1, audit + "R", (*turns, (ROLES[other], text)))
            if role[0] in LEGAL[state]:
                better(after, role[0], cost, audit + "K", (*turns, (role, text)))
        best = after
    cost, audit, turns = min((v for state, v in insert(best).items() if state in ("", "a")), key=lambda v: v[:2])
    numbers = [t for dated, t, *_ in rows if dated]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, list(turns)


def collocations(rows: list, least: int, share: int = 80, top: int = 2000) -> list:
    """(lang, rank, phrase, a, l, r, n, score) of (text, lang) rows"""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        candidates, longer, scored = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, Counter(), []
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        for p, a in candidates.items():
            if 100 * longer[p] < share * a:
                score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out
