"""Connected components of a link table, by alternating star contraction.

Each round hangs the neighbours of a node on the smallest node next to it, first
the larger neighbours, then the smaller ones. The links shrink to one star per
component in about log(n) rounds. Minima are combined before the shuffle, and
each round works on a checkpointed table, so lost executors cost one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.settings import materialize, shuffled


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one."""
    both = links.union(links.select("b", "a")) if larger else links
    both = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) if not larger else both
    least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m")))
    joined = both.join(shuffled(least), both["a"] == least["n"])
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("n", "m"))
    return out.where("a != b").distinct()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, whose two columns are the
    ends of each link (any order, repeats and self-links allowed, nulls ignored).
    The component is its smallest node. A table without links gives no rows."""
    a, b = links.columns[:2]
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(links)
    while before != now:
        links = materialize(_hang(_hang(links, larger=True), larger=False))
        before, now = now, _state(links)
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
