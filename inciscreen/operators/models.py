"""Rating models: least squares, ridge, lasso and random forest on MLlib, and
gradient-boosted trees over binned rows, with their test metrics,
cross-validation and the tables that explain the linear model.

Linear models see features standardised by the training rows' population
statistics (`features.fit_population_scaler`). MLlib's normal-equation
solver aggregates the Gram matrix in one distributed pass; the penalties of
the objectives below are converted to MLlib's `regParam` scale:

* ridge: minimise SSE + alpha |w|^2, i.e. regParam = alpha * std_pop(y) / n
  (MLlib scales the L2 term by the label's std);
* lasso: minimise SSE / (2n) + alpha |w|_1, i.e. regParam = alpha.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import t_test_p_value
from ..settings import materialize
from . import forests
from .features import FEATURES

LINEAR_MODELS = ("linear", "ridge", "lasso")
TREE_MODELS = ("random_forest", "gradient_boosting")
MODELS = LINEAR_MODELS + TREE_MODELS


def linear_estimator(kind: str, n_train: int, label_std_pop: float, alpha: float | None = None) -> LinearRegression:
    """An MLlib linear regression on the standardised features for `kind`."""
    common = dict(featuresCol="features_z", labelCol="rating", predictionCol="prediction",
                  fitIntercept=True, standardization=False)
    if kind == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", **common)
    if kind == "ridge":
        alpha = 1.0 if alpha is None else alpha
        reg = alpha * label_std_pop / n_train if n_train else 0.0
        return LinearRegression(regParam=reg, elasticNetParam=0.0, solver="normal", **common)
    if kind == "lasso":
        alpha = 0.01 if alpha is None else alpha
        return LinearRegression(regParam=alpha, elasticNetParam=1.0, solver="l-bfgs",
                                maxIter=10_000, tol=1e-12, **common)
    raise ValueError(kind)


# Candidate thresholds per feature for the tree learners. MLlib bins each
# feature; finer bins bring its split search close to testing every
# distinct value.
TREE_BINS = 128


def forest_estimator(seed: int = 42, trees: int = 100, depth: int = 10) -> RandomForestRegressor:
    """Bootstrap forest, every feature considered at each split."""
    return RandomForestRegressor(featuresCol="features_raw", labelCol="rating", predictionCol="prediction",
                                 numTrees=trees, maxDepth=depth, featureSubsetStrategy="all",
                                 bootstrap=True, subsamplingRate=1.0, seed=seed, maxBins=TREE_BINS)


def fit_boosting(train: DataFrame, test: DataFrame, rounds: int = 100, depth: int = 5, rate: float = 0.1,
                 checkpoint_every: int = 5) -> DataFrame:
    """Squared-error gradient boosting from the training mean: each round fits
    a regression tree of depth at most `depth` to the current residuals and
    adds it scaled by `rate`. Returns (product_id, rating, prediction) of the test rows.

    Features are cut into bins once. Training rows with equal bins always get equal
    scores, so each block of rows keeps only their count and the sum of their residuals.
    A tree grows one level per Spark job; the driver adds up the blocks' sums per node
    and bin. The residuals are checkpointed every few rounds, which keeps plans short.
    """
    size = len(train.select("features_raw").first()[0])
    names = [f"x{k}" for k in range(size)]

    def unpacked(rows: DataFrame, *others: str) -> DataFrame:
        values = vector_to_array("features_raw")
        return rows.select(*others, F.col("rating").cast("double").alias("rating"), *(values[k].alias(x) for k, x in enumerate(names)))

    rows = unpacked(train)
    edges = forests.bin_edges(rows, names, TREE_BINS)
    widths = [len(e) + 1 for e in edges]
    count, mean = rows.agg(F.count("rating"), F.avg("rating")).first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(forests.binned(b, edges), b.column(0).to_numpy()) for b in batches if len(b)]
        if parts:
            bins, label = map(np.concatenate, zip(*parts))
            cells, cell = np.unique(bins.view(f"V{size}").ravel(), return_inverse=True)
            yield block(cells.view(np.uint8).reshape(-1, size).T, np.bincount(cell).astype(float), np.bincount(cell, label - mean))

    def block(*arrays: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["cells", "n", "residual"])

    def grown(trees: Sequence[tuple], cells: np.ndarray) -> np.ndarray:
        """What `trees` add to the score of each cell."""
        every = np.arange(cells.shape[1])
        return sum((value[forests.descend(cells, every, feature, cut, depth)] for feature, cut, value in trees), np.zeros(len(every)))

    def opened(batches: Iterator[pa.RecordBatch], trees: Sequence[tuple]) -> Iterator[tuple]:
        for row in (r for b in batches for r in b.to_pylist()):
            cells = np.frombuffer(row["cells"], np.uint8).reshape(size, -1)
            n = np.frombuffer(row["n"])
            yield cells, n, np.frombuffer(row["residual"]) - n * grown(trees, cells)

    def node_sums(trees: Sequence[tuple], feature: np.ndarray, cut: np.ndarray, level: int) -> Callable:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells, n, residual in opened(batches, trees):
                every = np.arange(len(n))
                sums = forests.bin_sums(cells, widths, every, forests.descend(cells, every, feature, cut, level), 2**level, (n, residual))
                yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        return add_up

    def settle(trees: Sequence[tuple]) -> Callable:
        return lambda batches: (block(*found) for found in opened(batches, trees))

    # a small table still gives every core some rows
    cores = train.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-count // forests.BLOCK_ROWS), min(cores, -(-count // 10_000)), 1)
    state = "cells binary, n binary, residual binary"
    packed = materialize(rows.repartition(blocks).mapInArrow(pack, state))
    trees, settled = [], 0
    for m in range(rounds):
        feature, cut = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1, np.uint8)
        for level in range(depth):
            found = packed.mapInArrow(node_sums(trees[settled:], feature, cut, level), "sums binary").collect()
            total = sum(np.frombuffer(r.sums) for r in found).reshape(2, 2**level, -1)
            here = slice(2**level - 1, 2 ** (level + 1) - 1)
            feature[here], cut[here], *means = forests.best_splits(total, widths, 1e-12)
        trees.append((feature, cut, rate * np.stack(means, axis=1).ravel()))
        if (m + 1) % checkpoint_every == 0 and m + 1 < rounds:
            packed, settled = materialize(packed.mapInArrow(settle(trees[settled:]), state)), m + 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            score = mean + grown(trees, np.ascontiguousarray(forests.binned(b, edges).T))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(score)], ["product_id", "rating", "prediction"])

    return unpacked(test, "product_id").mapInArrow(predict, "product_id string, rating double, prediction double")


def regression_metrics(predictions: DataFrame, train_rows: DataFrame | None = None) -> DataFrame:
    """Per model: test rows, RMSE, MAE and R^2 from (model, rating,
    prediction) rows in one grouped pass; R^2 uses the test ratings' mean."""
    means = predictions.groupBy("model").agg(F.avg("rating").alias("_mean"))
    p = predictions.join(F.broadcast(means), "model")
    err = F.col("rating") - F.col("prediction")
    out = p.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (1 - F.sum(err * err) / F.sum((F.col("rating") - F.col("_mean")) ** 2)).alias("r2"),
    )
    if train_rows is not None:
        out = out.join(F.broadcast(train_rows), "model")
    return out


def leaderboard(metrics: DataFrame, rated: DataFrame) -> DataFrame:
    """Rank models by test RMSE (ties by name); gap to the best; baseline =
    sample std of rating over all rated products."""
    base = rated.agg(F.stddev_samp("rating").alias("baseline_rmse"))
    w = Window.orderBy(F.col("rmse").asc(), F.col("model").asc())
    ranked = metrics.select("model", "rmse").withColumn("rank", F.row_number().over(w))
    best = F.min("rmse").over(Window.partitionBy(F.lit(1)))
    return ranked.withColumn("gap_to_best", F.col("rmse") - best).crossJoin(F.broadcast(base)).select(
        "model", F.col("rank").cast("int"), "rmse", "gap_to_best", "baseline_rmse"
    )


def fold_column(df: DataFrame, k: int = 10, key: str = "product_id", seed: int = 42, buckets: int = 1024) -> DataFrame:
    """Assign each row to one of k folds of near-equal size (they differ by at
    most one row), fixed by the key.

    Rows are ordered by a hash of the key; the rank is the number of rows in
    earlier hash buckets (a small per-bucket count table) plus the position
    inside the bucket, so no single task sees all rows.
    """
    h = F.xxhash64(F.lit(f"fold:{seed}"), F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    pos = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)) - 1
    ranked = hashed.join(F.broadcast(offsets), "_b").withColumn("_rank", F.col("_off") + pos)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_h", "_b", "_off", "_rank")


def linear_fold_errors(folded: DataFrame, features: Sequence[str], label: str, k: int) -> list[float]:
    """RMSE of each fold's rows under the least-squares model (with intercept) of all
    other folds. `folded` has the features, the label and the row's `fold`.

    One pass adds up the products of all pairs of columns per fold. The sums that a
    fold is fitted on are those of all rows less its own, and its squared error
    follows from its own sums, so no fit reads the rows again."""
    columns = [*features, label]
    stats = folded.agg(*(f(c) for c in columns for f in (F.avg, F.stddev_pop))).first()
    means, spreads = np.array(stats[::2], float), np.array(stats[1::2], float)
    spreads[~(spreads > 0)] = 1.0
    size = len(columns) + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size, size))
        for batch in batches:
            fold = batch.column(0).to_numpy()
            # a common scale keeps the sums well conditioned and leaves the predictions as they are
            scaled = [(c.to_numpy(zero_copy_only=False) - m) / s for c, m, s in zip(batch.columns[1:], means, spreads)]
            rows = np.column_stack([np.ones(len(fold)), *scaled])
            for f in np.unique(fold):
                sums[f] += rows[fold == f].T @ rows[fold == f]
        at = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(sums.ravel())], ["fold", "i", "j", "total"])

    doubles = folded.select("fold", *(F.col(c).cast("double").alias(c) for c in columns))
    found = doubles.mapInArrow(products, "fold long, i long, j long, total double").groupBy("fold", "i", "j").agg(F.sum("total").alias("total"))
    own = np.zeros((k, size, size))
    for r in found.collect():
        own[r.fold, r.i, r.j] = r.total
    errors = []
    for fold in range(k):
        rest = own.sum(axis=0) - own[fold]
        weights = np.append(-np.linalg.lstsq(rest[:-1, :-1], rest[:-1, -1], rcond=None)[0], 1.0)
        errors.append(float(np.sqrt(weights @ own[fold] @ weights / own[fold, 0, 0]) * spreads[-1]))
    return errors


def fold_summary(fold_rmse: DataFrame) -> DataFrame:
    """Per setting: the fold RMSEs in fold order with mean, population std,
    extremes and coefficient of variation."""
    return fold_rmse.groupBy("setting").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "rmse"))), lambda s: s["rmse"]).alias("fold_rmse"),
        F.avg("rmse").alias("mean_rmse"),
        F.stddev_pop("rmse").alias("std_rmse"),
        F.min("rmse").alias("min_rmse"),
        F.max("rmse").alias("max_rmse"),
    ).withColumn("cv_pct", F.col("std_rmse") * 100 / F.col("mean_rmse"))


def cv_ttest(cv: DataFrame, a: str = "linear_train", b: str = "forest_train") -> DataFrame:
    """Unpaired pooled-variance t-test of two settings' fold RMSEs."""
    vals = cv.filter(F.col("setting").isin(a, b)).select("setting", F.explode("fold_rmse").alias("x"))
    ga, gb = F.when(F.col("setting") == a, F.col("x")), F.when(F.col("setting") == b, F.col("x"))
    s = vals.agg(
        F.count(ga).alias("n1"), F.count(gb).alias("n0"), F.avg(ga).alias("m1"), F.avg(gb).alias("m0"),
        F.var_samp(ga).alias("v1"), F.var_samp(gb).alias("v0"),
    )
    df_ = F.col("n1") + F.col("n0") - 2
    sp2 = ((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0")) / df_
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2) & (sp2 > 0)
    t = F.when(ok, (F.col("m1") - F.col("m0")) / (F.sqrt(sp2) * F.sqrt(1.0 / F.col("n1") + 1.0 / F.col("n0"))))
    p = F.when(t.isNotNull(), t_test_p_value(t, df_.cast("double")))
    return s.select(
        F.col("m1").alias("mean_linear"), F.col("m0").alias("mean_forest"), t.alias("t"),
        df_.cast("long").alias("df"), p.alias("p_value"), (p < 0.05).alias("significant"),
    )


def coefficient_rows(intercept: float, coefficients: Sequence[float], names: Sequence[str] = FEATURES) -> list[tuple]:
    """Rows of the coefficient table from a fitted linear model (13 weights)."""
    ranked = sorted(zip(names, coefficients), key=lambda fc: (-abs(fc[1]), fc[0]))
    rank = {f: i + 1 for i, (f, _) in enumerate(ranked)}
    pos = {f for f, c in sorted(((f, c) for f, c in zip(names, coefficients) if c > 0), key=lambda fc: (-fc[1], fc[0]))[:3]}
    neg = {f for f, c in sorted(((f, c) for f, c in zip(names, coefficients) if c < 0), key=lambda fc: (fc[1], fc[0]))[:3]}
    rows = [("intercept", float(intercept), None, False, False)]
    rows += [(f, float(c), rank[f], f in pos, f in neg) for f, c in zip(names, coefficients)]
    return rows


def residual_summary(predictions: DataFrame) -> DataFrame:
    """Residual = rating - prediction (positive: the model under-estimates)."""
    r = F.col("rating") - F.col("prediction")
    return predictions.agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_residual"), F.stddev_pop(r).alias("std_residual"),
        F.max(r).alias("max_residual"), F.min(r).alias("min_residual"),
    )
