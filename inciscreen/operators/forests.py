"""Random regression forests for many rows, several forests at a time.

Features are cut into bins once, and rows are packed into blocks in which rows with
equal bins share one cell. The trees of all forests grow together, one level per Spark
job: tasks add up bootstrap counts and label sums per node and bin, for one block and a
share of the trees; a shuffle by tree merges the blocks' sums and picks the best splits.
Only splits reach the driver, so its memory depends on the trees, not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import materialize

#: Rows of a block. A task holds one block.
BLOCK_ROWS = 2_000_000
_BLOCK = "ids array<string>, cells binary, cell binary, label binary, fold binary, draw binary"
_POISSON = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def bin_edges(rows: DataFrame, columns: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per column, the thresholds between its bins: halfway between neighbouring values,
    or between quantiles if there are more than `bins` values."""
    shares = F.array(*(F.lit(k / (bins - 1)) for k in range(bins)))
    found = rows.agg(*(f for c in columns for f in (F.approx_count_distinct(c), F.percentile_approx(c, shares, 10_000)))).first()
    few = [c for c, n in zip(columns, found[::2]) if n is not None and n <= 2 * bins]
    values = rows.agg(F.lit(0).alias("_"), *(F.collect_set(c).alias(c) for c in few)).first().asDict()
    edges = []
    for column, quantiles in zip(columns, found[1::2]):
        exact = values.get(column, ())
        points = np.unique(np.array(exact if 0 < len(exact) <= bins else quantiles or [], float))
        edges.append((points[1:] + points[:-1]) / 2)
    return edges


def binned(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> np.ndarray:
    """One row of bins per row; the features are the last columns of `batch`."""
    columns = batch.columns[-len(edges):]
    return np.column_stack([np.searchsorted(e, c.to_numpy(zero_copy_only=False)).astype(np.uint8) for e, c in zip(edges, columns)])


def _pack(edges: Sequence[np.ndarray]) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(binned(b, edges), *(c.to_numpy() for c in b.columns[1:4]), b.column(0)) for b in batches if len(b)]
        if parts:
            bins, label, fold, draw = map(np.concatenate, list(zip(*parts))[:4])
            ids = pa.concat_arrays([part[4] for part in parts])
            cells, cell = np.unique(bins.view(f"V{len(edges)}").ravel(), return_inverse=True)
            by_feature = cells.view(np.uint8).reshape(-1, len(edges)).T
            blobs = (by_feature, cell.astype(np.int64), label, fold, draw.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([a.tobytes()], pa.binary()) for a in blobs)],
                                             ["ids", "cells", "cell", "label", "fold", "draw"])

    return pack


def _bootstrap(draw: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree, fixed by the row's own random bits."""
    bits = (draw + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return _POISSON[bits >> np.uint64(48)]


def descend(cells: np.ndarray, at: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Position, within level `depth` of a tree, of the node that holds each cell in `at`."""
    node, flat = np.zeros(len(at), np.int64), cells.ravel()
    for level in range(depth):
        split = node + (2**level - 1)
        node = 2 * node + (flat[feature[split] * cells.shape[1] + at] > cut[split])
    return node


def bin_sums(cells: np.ndarray, widths: Sequence[int], at: np.ndarray, node: np.ndarray, nodes: int,
             weights: Sequence[np.ndarray]) -> np.ndarray:
    """Sums of each of `weights` per node and bin, all features' bins side by side. The
    cells in `at` lie in the nodes `node`."""
    sums, start = np.empty((len(weights), nodes, sum(widths))), 0
    for bins, width in zip(cells, widths):
        place = node * width + bins[at]
        for total, weight in zip(sums, weights):
            total[:, start : start + width] = np.bincount(place, weight, nodes * width).reshape(nodes, width)
        start += width
    return sums


def best_splits(sums: np.ndarray, widths: Sequence[int], least: float = 1e-6) -> tuple[np.ndarray, ...]:
    """(feature, last bin to the left, left mean, right mean) per node, from the counts
    and label sums per node and bin. Nodes that no split improves by more than `least` per
    row send all to the left."""
    n, s = sums[:, :, : widths[0]].sum(axis=2)
    mean = s / np.maximum(n, 1)
    best, feature, cut = np.full(len(n), least) * np.maximum(n, 1), np.zeros(len(n), np.int64), np.full(len(n), 255, np.uint8)
    left, right = mean.copy(), mean.copy()
    start, every = 0, np.arange(len(n))
    for f, width in enumerate(widths):
        nl, sl = sums[:, :, start : start + width - 1].cumsum(axis=2)
        start += width
        if width == 1:
            continue
        nr, sr = n[:, None] - nl, s[:, None] - sl
        # what the split takes off the squared error
        gain = np.where((nl > 0) & (nr > 0), (sl - nl * mean[:, None]) ** 2 * n[:, None] / np.maximum(nl * nr, 1), 0)
        k = gain.argmax(axis=1)
        better = gain[every, k] > best * (1 + 1e-9)
        at = every[better], k[better]
        best[better], feature[better], cut[better] = gain[at], f, k[better]
        left[better], right[better] = sl[at] / nl[at], sr[at] / nr[at]
    return feature, cut, left, right


def held_out_predictions(rows: DataFrame, features: Sequence[str], folds: int, trees: int = 100, depth: int = 10,
                         bins: int = 128, seed: int = 42, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(product_id, fold, rating, prediction) of the rows in folds 0 to `folds` - 1, each
    predicted by a random forest grown on the rows of all other folds. `rows` has the
    features, `product_id`, `rating` and `fold`; higher folds are only learnt from.

    Each tree is grown on a bootstrap sample of rows, drawn by `seed` and the row's id,
    with every feature considered at each split; a forest predicts its trees' mean."""
    edges = bin_edges(rows, features, bins)
    widths = [len(e) + 1 for e in edges]
    found = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.min("rating").alias("lo"), F.max("rating").alias("hi")).collect()
    count = sum(r.n for r in found)
    middle = sum(r.n * (r.lo + r.hi) / 2 for r in found) / max(count, 1)
    ranges = [[(r.lo, r.hi) for r in found if r.fold != f] for f in range(folds)]
    blocks = -(-count // block_rows) or 1
    draw = F.xxhash64(F.lit(f"forest:{seed}"), F.col("product_id"))
    columns = [F.col("product_id"), F.col("rating").cast("double"), F.col("fold").cast("long"), draw, *(F.col(c).cast("double") for c in features)]
    packed = materialize(rows.select(*columns).repartition(blocks).mapInArrow(_pack(edges), _BLOCK))
    # every task takes one block and a share of the trees
    shares = max(1, min(trees, 2 * rows.sparkSession.sparkContext.defaultParallelism // blocks))
    tasks = reduce(DataFrame.unionAll, (packed.drop("ids").withColumn("share", F.lit(k)) for k in range(shares)))
    feature, cut = np.zeros((folds, trees, 2**depth - 1), np.int64), np.zeros((folds, trees, 2**depth - 1), np.uint8)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (r for b in batches for r in b.to_pylist()):
            kinds = (("cells", np.uint8), ("cell", np.int64), ("label", float), ("fold", np.int64), ("draw", np.uint64))
            cells, *rest = (np.frombuffer(row[name], kind) for name, kind in kinds)
            yield cells.reshape(len(widths), -1), *rest, row.get("share")

    def node_sums(level: int, feature: np.ndarray, cut: np.ndarray) -> Callable:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells, cell, label, fold, draw, share in opened(batches):
                held = [np.flatnonzero(fold == f) for f in range(folds)]
                for tree in range(share, trees, shares):
                    drawn = _bootstrap(draw, tree).astype(float)
                    weights = drawn, drawn * (label - middle)
                    every = [np.bincount(cell, w, cells.shape[1]) for w in weights]
                    for f, own in enumerate(held):
                        # a forest learns from all rows but those of its own fold
                        n, s = (total - np.bincount(cell[own], w[own], cells.shape[1]) for total, w in zip(every, weights))
                        at = np.flatnonzero(n)
                        node = descend(cells, at, feature[f, tree], cut[f, tree], level)
                        yield from result(f * trees + tree, bin_sums(cells, widths, at, node, 2**level, (n[at], s[at])))

        def result(tree: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = sums.astype(np.float32).tobytes() if blocks > 1 else _splits_blob(sums, widths)
            yield pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([found], pa.binary())], ["tree", "found"])

        return add_up

    def merge(level: int) -> Callable:
        def merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, 2**level, sum(widths)))
            for blob in (v for b in batches for v in b.column(1)):
                total += np.frombuffer(blob.as_buffer(), np.float32).reshape(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([_splits_blob(total, widths)], pa.binary())], ["tree", "found"])

        return merged

    for level in range(depth):
        found = tasks.mapInArrow(node_sums(level, feature, cut), "tree long, found binary")
        if blocks > 1:
            found = found.groupBy("tree").applyInArrow(merge(level), "tree long, found binary")
        value = np.zeros((folds, trees, 2 ** (level + 1)))
        here = slice(2**level - 1, 2 ** (level + 1) - 1)
        for row in found.collect():
            f, tree = divmod(row.tree, trees)
            splits = np.frombuffer(row.found).reshape(4, -1)
            feature[f, tree, here], cut[f, tree, here] = splits[0], splits[1]
            value[f, tree] = splits[2:].T.ravel()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1) for b in batches for k in range(len(b))):
            (cells, cell, label, fold, _, _), = opened([batch.select(batch.schema.names[1:])])
            ids = batch.column(0).flatten()
            for f in range(folds):
                held = np.flatnonzero(fold == f)
                at, row = np.unique(cell[held], return_inverse=True)
                guess = middle + sum(value[f, t][descend(cells, at, feature[f, t], cut[f, t], depth)] for t in range(trees)) / trees
                if ranges[f]:
                    guess = guess.clip(min(r[0] for r in ranges[f]), max(r[1] for r in ranges[f]))
                columns = [ids.take(pa.array(held)), pa.array(np.full(len(held), f)), pa.array(label[held]), pa.array(guess[row])]
                yield pa.RecordBatch.from_arrays(columns, ["product_id", "fold", "rating", "prediction"])

    return packed.mapInArrow(predict, "product_id string, fold long, rating double, prediction double")


def _splits_blob(sums: np.ndarray, widths: Sequence[int]) -> bytes:
    return np.stack([np.asarray(part, float) for part in best_splits(sums, widths)]).tobytes()
