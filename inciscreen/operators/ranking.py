"""Exact ranks of very large tables: no task holds more than a range of the values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import materialize
from .screen import broadcast_if_small


def exact_percentiles(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Percentiles of the non-null `x` for each `key`, interpolated linearly.

    Returns key, n (values) and q, an array in the order of `probabilities`. Equal values
    are counted first and spread by range; only the ranges that hold a wanted rank are
    searched. Keys without values are absent."""
    counts = values.where("x is not null").groupBy("key", "x").agg(F.count("*").alias("times"))
    placed = materialize(counts.repartitionByRange("key", "x").withColumn("part", F.spark_partition_id()))
    # one row per key and range
    held = placed.groupBy("key", "part").agg(F.sum("times").alias("held"))
    whole, until_now = Window.partitionBy("key"), Window.partitionBy("key").orderBy("part")
    held = held.withColumns({"n": F.sum("held").over(whole), "before": F.sum("held").over(until_now) - F.col("held")})
    ranks = [(F.floor((F.col("n") - 1) * p), F.ceil((F.col("n") - 1) * p)) for p in probabilities]
    wanted = F.exists(F.array(*(r for pair in ranks for r in pair)), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("held")))
    found = held.where(wanted).select(F.struct("key", "part").alias("range"), "n", "before")
    rows = placed.withColumn("range", F.struct("key", "part")).join(broadcast_if_small(found), "range")
    last = F.col("before") + F.sum("times").over(Window.partitionBy("range").orderBy("x"))
    rows = rows.withColumn("last", last)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("last")) & (rank >= F.col("last") - F.col("times")), F.col("x")))

    ends = [column for k, (low, high) in enumerate(ranks) for column in (at(low).alias(f"low{k}"), at(high).alias(f"high{k}"))]
    between = []
    for k, p in enumerate(probabilities):
        low, high, (below, above) = F.col(f"low{k}"), F.col(f"high{k}"), ranks[k]
        rank = (F.col("n") - 1) * p
        between.append(F.when(low == high, low).otherwise((above - rank) * low + (rank - below) * high))
    return rows.groupBy("key", "n").agg(*ends).select("key", "n", F.array(*between).alias("q"))


def with_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """`df` sorted by `order`, with each row's place in it as `position`, from 0."""
    row = F.monotonically_increasing_id()
    placed = materialize(df.orderBy(*order).withColumn("_row", row))
    # the upper bits of a row's id number its partition, the lower 33 its place there
    part = F.shiftright("_row", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    # one row per partition
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    offsets = materialize(sizes.select("_part", before.alias("_before")))
    position = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), part == F.col("_part")).withColumn("position", position).drop("_row", "_part", "_before")
