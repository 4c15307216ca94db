import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from inciscreen.operators import features as feat
from inciscreen.operators import forests, models
from inciscreen.plans import modelling


@pytest.fixture(scope="module")
def data(spark, sf001):
    return modelling.RatingData(spark, sf001)


def _matrix(df):
    pdf = df.toPandas()
    return pdf[list(feat.FEATURE_COLS)].to_numpy(float), pdf.rating.to_numpy(float), pdf


def _standardise(x_train, x):
    m, s = x_train.mean(0), x_train.std(0)
    s[s == 0] = 1.0
    return (x - m) / s


def _lasso_cd(x, y, alpha, iters=20000):
    """Coordinate descent for (1/2n)|y - b - xw|^2 + alpha |w|_1."""
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(p)
    sq = (xc ** 2).sum(0) / n
    for _ in range(iters):
        old = w.copy()
        for j in range(p):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / sq[j] if sq[j] > 0 else 0.0
        if np.abs(w - old).max() < 1e-13:
            break
    return ym - xm @ w, w


def test_linear_models_reach_the_defined_optimum(data):
    xt, yt, _ = _matrix(data.train)
    xs, ys, test_pdf = _matrix(data.test)
    zt, zs = _standardise(xt, xt), _standardise(xt, xs)
    a = np.column_stack([np.ones(len(zt)), zt])
    ols = np.linalg.lstsq(a, yt, rcond=None)[0]
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0.0
    ridge = np.linalg.solve(a.T @ a + 1.0 * pen, a.T @ yt)
    b, w = _lasso_cd(zt, yt, 0.01)
    expected = {
        "linear": ols[0] + zs @ ols[1:],
        "ridge": ridge[0] + zs @ ridge[1:],
        "lasso": b + zs @ w,
    }
    for kind, tol in (("linear", 1e-6), ("ridge", 1e-6), ("lasso", 1e-4)):
        got = modelling.predictions(data, kind).toPandas().set_index("product_id").loc[test_pdf.product_id]
        assert np.allclose(got.prediction.to_numpy(), expected[kind], rtol=tol, atol=0), kind


def test_split_depends_only_on_the_key(spark, data):
    a = feat.split_train_test(data.data.select("product_id")).collect()
    b = feat.split_train_test(data.data.select("product_id").repartition(5)).collect()
    assert sorted(a) == sorted(b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert 0.15 < share < 0.25


def test_folds_are_balanced_and_fixed(data):
    f1 = {r.product_id: r.fold for r in models.fold_column(data.data.select("product_id")).collect()}
    f2 = {r.product_id: r.fold for r in models.fold_column(data.data.select("product_id").repartition(3)).collect()}
    assert f1 == f2
    sizes = np.bincount(list(f1.values()), minlength=10)
    assert sizes.max() - sizes.min() <= 1


def test_saved_model_scores_the_same_after_reload(spark, data, sf001):
    pipe = PipelineModel(data.stages + modelling.fit_linear_kind(data.train, "linear"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    pipe.write().save(path)
    cands = modelling._candidates(spark, sf001)
    a = pipe.transform(cands).select("candidate_id", "prediction").orderBy("candidate_id").collect()
    b = PipelineModel.load(path).transform(cands).select("candidate_id", "prediction").orderBy("candidate_id").collect()
    assert a == b


def test_unknown_type_fails_and_unknown_brand_is_other(spark, data):
    pipe = PipelineModel(data.stages)
    ok = spark.createDataFrame([(10.0, 1, 0, 1, 0, data.labels["product_type"][0], "No Such Brand")],
                               "price_usd double, restricted_ingredient_count long, cmr_count long, "
                               "has_restricted_ingredient int, has_cmr int, product_type string, brand_name string")
    row = pipe.transform(ok).first()
    assert row.brand_group == "Other"
    bad = ok.withColumn("product_type", ok.product_type.substr(1, 0))
    with pytest.raises(Exception):
        pipe.transform(bad).collect()


def test_coefficients_table_marks_extremes():
    rows = models.coefficient_rows(4.0, [0.3, -0.2, 0.1, -0.5, 0.0, 0.05, -0.01, 0.2, 0.0, 0.0, 0.0, 0.0, 0.0])
    by = {r[0]: r for r in rows}
    assert by["intercept"][2] is None
    assert by["restricted_ingredient_count"][2] == 1 and by["restricted_ingredient_count"][4]
    assert sum(r[3] for r in rows) == 3 and sum(r[4] for r in rows) == 3
    assert math.isclose(by["price_usd"][1], 0.3)


def test_fold_errors_equal_separate_fits(data):
    folded = models.fold_column(data.train, 5)
    x, y, pdf = _matrix(folded)
    expected = []
    for fold in range(5):
        held = (pdf.fold == fold).to_numpy()
        design = np.column_stack([np.ones(len(x)), _standardise(x[~held], x)])
        weights = np.linalg.lstsq(design[~held], y[~held], rcond=None)[0]
        expected.append(math.sqrt(np.mean((y[held] - design[held] @ weights) ** 2)))
    assert models.linear_fold_errors(folded, feat.FEATURE_COLS, "rating", 5) == pytest.approx(expected, rel=1e-9)


def test_forests_grow_alike_from_one_block_or_several(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{k}", k % 3, float(a), float(b), 1.0 + 3.0 * bool(a > 4) + 0.5 * bool(b > 7)) for k, (a, b) in enumerate(rng.integers(0, 10, (600, 2)))]
    folded = spark.createDataFrame(rows, "product_id string, fold int, a double, b double, rating double")
    one, several = ({r.product_id: r for r in forests.held_out_predictions(folded, ["a", "b"], 2, trees=8, depth=3, block_rows=n).collect()}
                    for n in (1000, 150))
    # the third fold is only learnt from
    assert one.keys() == several.keys() == {r[0] for r in rows if r[1] < 2}
    for key, row in one.items():
        assert row.prediction == pytest.approx(row.rating, abs=1e-5)
        assert several[key].prediction == pytest.approx(row.prediction, abs=1e-5)


def test_bin_sums_add_up_each_weight_per_node_and_bin():
    cells = np.array([[0, 1, 1, 0], [2, 0, 2, 1]], np.uint8)
    at, node = np.array([0, 1, 2]), np.array([0, 1, 1])
    counts, labels = forests.bin_sums(cells, [2, 3], at, node, 2, (np.array([1.0, 2.0, 3.0]), np.array([0.5, -1.0, 4.0])))
    assert counts.tolist() == [[1, 0, 0, 0, 1], [0, 5, 2, 0, 3]]
    assert labels.tolist() == [[0.5, 0, 0, 0, 0.5], [0, 3, -1, 0, 4]]


def test_forest_job_count_does_not_grow_with_folds(spark):
    rows = spark.range(60).selectExpr("string(id) product_id", "int(id % 6) fold", "double(id % 7) a", "double(id % 5) rating")
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for folds in (2, 6):
        spark.sparkContext.setJobGroup(f"forests of {folds}", "")
        forests.held_out_predictions(rows, ["a"], folds, trees=4, depth=2).collect()
        jobs.append(len(tracker.getJobIdsForGroup(f"forests of {folds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_boosting_closes_a_tenth_of_the_gap_each_round(spark):
    # one feature that tells the two ratings apart: each round leaves nine tenths of the residual
    rows = [(f"p{k}", Vectors.dense([k % 2, k % 3]), 1.0 + 3 * (k % 2)) for k in range(60)]
    train = spark.createDataFrame(rows, ["product_id", "features_raw", "rating"])
    found = models.fit_boosting(train, train, rounds=8).collect()
    assert [r.prediction for r in found] == pytest.approx([2.5 + (r.rating - 2.5) * (1 - 0.9**8) for r in found])


def test_a_boosting_round_takes_one_job_per_level(spark):
    rows = [(f"p{k}", Vectors.dense([k % 5, k % 3]), float(k % 5)) for k in range(60)]
    train = spark.createDataFrame(rows, ["product_id", "features_raw", "rating"])
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for rounds in (1, 3):
        spark.sparkContext.setJobGroup(f"boosting of {rounds}", "")
        models.fit_boosting(train, train, rounds=rounds, depth=2).collect()
        jobs.append(len(tracker.getJobIdsForGroup(f"boosting of {rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 2 * 2


def test_prices_change_nothing_else(spark, sf0001):
    grid = modelling.price_sensitivity(spark, sf0001, 20.0, 40.0, 3)
    rows = grid.orderBy("candidate_id", "step").limit(9).collect()
    assert [(r.step, r.price_usd) for r in rows] == [(0, 20.0), (1, 30.0), (2, 40.0)] * 3
    model = modelling.load_linear_model(spark, sf0001)
    for r in rows[:4]:
        one = modelling._candidates(spark, sf0001).where(f"candidate_id = {r.candidate_id}").withColumn("price_usd", F.lit(r.price_usd))
        assert model.transform(one).first().prediction == pytest.approx(r.predicted_rating)
