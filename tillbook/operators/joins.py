"""Joins: dimension lookups, ticket-line matching and group shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

# Rows whose lookup key is NULL can never match; when the join shuffles they
# are spread over this many hash buckets instead of landing in one task.
NULL_KEY_BUCKETS = 256
# Tasks that share the rows of a hot key.
HOT_TASKS = 16
# The salt hashes this many leading non-key columns; few enough that the
# scan still reads only the columns the query needs.
SALT_COLUMNS = 4


def _salt_of(dtype: DataType, salt: Column) -> Column | None:
    """A stand-in key of ``dtype`` built from a small integer, or None for types it cannot take."""
    if isinstance(dtype, (StringType, NumericType)):
        return salt.cast(dtype)
    if isinstance(dtype, DateType):
        return F.date_from_unix_date(salt.cast("int"))
    return None


def hot_keys(df: DataFrame, *keys: str | Column, share: float = 0.01) -> list[int]:
    """Hashes of the keys that hold at least ``share`` of the rows, for the ``hot`` of :func:`lookup`.

    A frequent-items sketch reads the key columns once.  At most ``1 / share`` keys can
    be that frequent, so the list stays short whatever the table holds.  Rows with a NULL key don't count.
    """
    present = reduce(lambda a, b: a & b, [(F.col(k) if isinstance(k, str) else k).isNotNull() for k in keys])
    most = int(1 / share)
    found = df.where(present).select(F.xxhash64(*keys).alias("key")) \
        .agg(F.expr(f"approx_top_k(key, {most}, {64 * most})").alias("top"), F.count("key").alias("n")).first()
    return [item.item for item in found.top or [] if item["count"] >= share * found.n]


def _pairs(on: str | Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, Mapping):
        return list(on.items())
    return [(c, c) for c in on]


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | Mapping[str, str],
           cols: Sequence[str] | Mapping[str, str] | None = None, how: str = "left", hot: Sequence[int] = ()) -> DataFrame:
    """Attach attributes of ``dim`` to ``df`` by equal keys.

    ``on`` names the key columns, or maps ``df`` columns to ``dim`` columns.
    ``cols`` picks the attributes (a mapping renames them); by default all
    non-key columns.  ``how='left'`` keeps unmatched rows, ``'inner'`` keeps
    only matches.  ``dim`` should hold one row per key; otherwise rows repeat.

    The join carries no hint: Spark broadcasts ``dim`` when its files, or its
    size measured while running, are small enough, and shuffles otherwise.
    So that a shuffle stays even, rows of a left join whose key is NULL take a
    salted key spread over ``NULL_KEY_BUCKETS`` values, and a guard keeps them
    from matching.  ``hot`` lists keys that hold a large share of the rows
    (:func:`hot_keys`): their ``df`` rows are dealt to ``HOT_TASKS`` salts, and only
    their ``dim`` rows are repeated, once per salt.
    """
    pairs = _pairs(on)
    if cols is None:
        right_keys = {r for _, r in pairs}
        cols = [c for c in dim.columns if c not in right_keys]
    out_names = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    tmp_keys = [f"__lk{i}" for i in range(len(pairs))]
    right = dim.select(
        *[F.col(r).alias(t) for (_, r), t in zip(pairs, tmp_keys)],
        *[F.col(src).alias(dst) for src, dst in out_names.items()],
    )
    if how != "left" or any(_salt_of(df.schema[l].dataType, F.lit(0)) is None for l, _ in pairs):
        cond = [F.col(l) == F.col(t) for (l, _), t in zip(pairs, tmp_keys)]
        return df.join(right, cond, how).drop(*tmp_keys)
    key_cols = {l for l, _ in pairs}
    spread_cols = [c for c in df.columns if c not in key_cols][:SALT_COLUMNS] or list(key_cols)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(NULL_KEY_BUCKETS))
    salted = [f"__sk{i}" for i in range(len(pairs))]
    left = df.withColumns({
        s: F.coalesce(F.col(l), _salt_of(df.schema[l].dataType, salt)) for (l, _), s in zip(pairs, salted)})
    cond = [F.col(s) == F.col(t) for s, t in zip(salted, tmp_keys)]
    cond += [F.col(l).isNotNull() for l, _ in pairs]
    if hot:
        own = F.xxhash64(*[F.col(l) for l, _ in pairs]).isin(list(hot))
        other = F.xxhash64(*[F.col(t).cast(df.schema[l].dataType) for (l, _), t in zip(pairs, tmp_keys)]).isin(list(hot))
        left = left.withColumn("__ls", F.when(own, F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(HOT_TASKS))).otherwise(0))
        right = right.withColumn("__rs", F.explode(F.when(other, F.sequence(F.lit(0), F.lit(HOT_TASKS - 1))).otherwise(F.array(F.lit(0)))))
        cond.append(F.col("__ls") == F.col("__rs"))
        salted += ["__ls", "__rs"]
    return left.join(right, cond, how).drop(*salted, *tmp_keys)


def map_codes(df: DataFrame, crosswalk: DataFrame, src: str, dst: str, out: str,
              code: str | Column | None = None) -> DataFrame:
    """Translate ``code`` (default the column ``out``) through ``crosswalk[src] -> crosswalk[dst]``.

    Unmapped codes give NULL; a code listed twice maps to its smallest
    target.
    """
    code = F.col(out) if code is None else (F.col(code) if isinstance(code, str) else code)
    key = "__code"
    # A code listed twice maps to its smallest target, whatever the input order.
    walk = crosswalk.groupBy(F.col(src).alias(key)).agg(F.min(dst).alias("__mapped"))
    joined = lookup(df.withColumn(key, code), walk, key)
    return joined.withColumn(out, F.col("__mapped")).drop(key, "__mapped")


def join_lines(headers: DataFrame, lines: DataFrame, match: str = "day",
               header_time: str = "sold_at", line_time: str = "line_at",
               keys: Sequence[str] = ("store_code", "sale_code")) -> DataFrame:
    """Pair each line with every header of equal raw store and sale code.

    ``match='day'`` also requires the same calendar date of the two times;
    ``match='instant'`` requires equal times.  Series is not part of the key.
    Codes are compared as stored.

    Both sides are large and meet by the keys alone; the times are compared behind the
    join.  So tables stored in buckets of these keys (``sources.write_bucketed``)
    join without a shuffle, and others shuffle once.
    """
    h = headers.alias("h")
    ln = lines.alias("l")
    cond = [F.col(f"h.{k}") == F.col(f"l.{k}") for k in keys]
    if match == "day":
        cond.append(F.date_diff(F.col(f"h.{header_time}"), F.col(f"l.{line_time}")) == 0)
    elif match == "instant":
        cond.append(F.col(f"l.{line_time}").between(F.col(f"h.{header_time}"), F.col(f"h.{header_time}")))
    else:
        raise ValueError(f"unknown match {match!r}")
    return h.join(ln, cond, "inner")


def with_group_share(df: DataFrame, keys: Sequence[str], value: str, total: str = "group_total",
                     share: str = "share") -> DataFrame:
    """Add each row's group total and its share of it (a double; NULL for a zero total).

    The total is a window sum, so the input is read once.  Every row of a
    group meets in one task, so use it on aggregated inputs whose groups are
    bounded (stores of a month), not on raw facts.
    """
    with_total = df.withColumn(total, F.sum(value).over(Window.partitionBy(*keys)))
    return with_total.withColumn(
        share, F.try_divide(F.col(value).cast("double"), F.col(total).cast("double")))


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, Mapping[str, str], str]],
              hot: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """Chain left lookups.  Each entry is ``(dim, on, prefix)``; ``hot`` maps fact columns to their hot keys.

    Attribute columns of a dimension are renamed ``<prefix><name>`` (or
    ``<prefix>dim_<name>`` when that is taken) so that names never clash; a later entry may key on an attribute an earlier one
    added.  The hot keys of a lookup by several columns stand under their names joined by commas.
    """
    out = fact
    for dim, on, prefix in dims:
        taken = set(out.columns)
        attrs = {c: f"{prefix}{c}" if f"{prefix}{c}" not in taken else f"{prefix}dim_{c}" for c in dim.columns if c not in on.values()}
        out = lookup(out, dim, on, attrs, hot=(hot or {}).get(",".join(on), ()))
    return out
