"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import checkpoint_root


def connected_components(links: DataFrame, low: str = "a", high: str = "b") -> DataFrame:
    """Return one row (node, component) per node of ``links``; component is its smallest reachable node.

    First every node merges into the smallest of itself and its neighbours, and only
    links between merged nodes go on, each once: a group around its smallest node
    is done then, however large it is.  In the rest, every node repeatedly takes the
    smallest label among its neighbours and then its label's own label, which
    halves the remaining distance, until no label changes.

    Nothing but one flag a round reaches the driver: joins are sorted merges, as a
    broadcast would gather a table of nodes there.  Each round is cut off by a
    reliable checkpoint.  Null ends are ignored; an empty table gives an empty table.
    """
    context = links.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(links.sparkSession))
    pairs = _pairs(links, low, high)
    merged = _smallest_near(pairs)
    into = merged.hint("merge")
    rest = _pairs(pairs.join(into.toDF("a", "low"), "a").join(into.toDF("b", "high"), "b"), "low", "high")
    if rest.isEmpty():
        return merged
    found = _spread_labels(rest).toDF("component", "label")
    return merged.join(found.hint("merge"), "component", "left").select("node", F.coalesce("label", "component").alias("component")).checkpoint()


def _pairs(links: DataFrame, low: str, high: str) -> DataFrame:
    """Each link between different nodes once, the smaller one first."""
    return links.where(F.col(low) != F.col(high)).select(F.least(low, high).alias("a"), F.greatest(low, high).alias("b")).distinct().checkpoint()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("b", "a")).toDF("node", "other")


def _smallest_near(pairs: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return _both_ways(pairs).groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("component")).checkpoint()


def _spread_labels(pairs: DataFrame) -> DataFrame:
    """The smallest reachable node of each node."""
    links, labels = _both_ways(pairs), _smallest_near(pairs)
    while True:
        near = links.join(labels.toDF("other", "component").hint("merge"), "other").groupBy("node").agg(F.min("component").alias("near"))
        step = labels.join(near.hint("merge"), "node").select("node", F.least("component", "near").alias("label"), F.col("component").alias("old"))
        jump = labels.toDF("label", "further").hint("merge")
        new = step.join(jump, "label").select(
            "node", F.least("label", "further").alias("component"), "old").checkpoint()
        changed = new.where("component <> old").limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return labels
