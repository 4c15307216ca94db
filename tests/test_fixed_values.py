"""Reports and model figures on small made-up rows, with results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from inciscreen.operators import catalogs, models, reports, stats


def rows(df):
    return [tuple(r) for r in df.collect()]


PREDICTIONS = [("a", 1.0, 2.0), ("a", 3.0, 3.0), ("a", 5.0, 4.0), ("b", 1.0, 3.0), ("b", 5.0, 3.0)]


def test_metrics_and_leaderboard(spark):
    predictions = spark.createDataFrame(PREDICTIONS, "model string, rating double, prediction double")
    metrics = models.regression_metrics(predictions)
    found = {r.model: r for r in metrics.collect()}
    assert (found["a"].test_rows, found["b"].test_rows) == (3, 2)
    assert found["a"].rmse == pytest.approx(math.sqrt(2 / 3)) and found["a"].mae == pytest.approx(2 / 3)
    assert found["a"].r2 == pytest.approx(0.75) and found["b"].r2 == pytest.approx(0.0)
    board = models.leaderboard(metrics, spark.createDataFrame([(1.0,), (3.0,), (5.0,)], "rating double"))
    best, other = sorted(board.collect(), key=lambda r: r["rank"])
    assert (best.model, best["rank"], best.gap_to_best, best.baseline_rmse) == ("a", 1, 0.0, 2.0)
    assert (other.model, other["rank"]) == ("b", 2) and other.gap_to_best == pytest.approx(2 - math.sqrt(2 / 3))


def test_residuals(spark):
    found = models.residual_summary(spark.createDataFrame(PREDICTIONS[:3], "model string, rating double, prediction double")).first()
    assert tuple(found) == (3, 0.0, pytest.approx(math.sqrt(2 / 3)), 1.0, -1.0)


def test_fold_summary_and_test(spark):
    errors = [("linear_train", k, e) for k, e in enumerate([1.0, 2.0, 3.0])] + [("forest_train", k, e) for k, e in enumerate([2.0, 3.0, 4.0])]
    summary = models.fold_summary(spark.createDataFrame(errors[::-1], "setting string, fold int, rmse double"))
    linear = summary.where("setting = 'linear_train'").first()
    assert linear.fold_rmse == [1.0, 2.0, 3.0] and linear.mean_rmse == 2.0
    assert linear.std_rmse == pytest.approx(math.sqrt(2 / 3)) and linear.cv_pct == pytest.approx(50 * math.sqrt(2 / 3))
    found = models.cv_ttest(summary).first()
    # pooled variance 1, standard error sqrt(2 / 3), 4 degrees of freedom
    assert found.t == pytest.approx(-math.sqrt(1.5)) and found.df == 4
    assert found.p_value == pytest.approx(0.2878641347266908) and found.significant is False


def test_quarantined_listings(spark):
    retail = spark.createDataFrame([
        (1, "P1", None, "Makeup", None), (2, "P2", "['a']", "Toys", None), (3, "P3", "['a']", "Makeup", "Tools"),
        (4, "P4", "a, b", "Makeup", None), (5, "P5", "[]", "Makeup", None), (6, "P6", "['a']", "Makeup", None),
    ], "src_order long, product_id string, ingredients string, primary_category string, secondary_category string")
    assert sorted(rows(catalogs.retail_dropped_listings(retail))) == [
        (1, "P1", "null_ingredients"), (2, "P2", "category_not_kept"), (3, "P3", "category_excluded"), (4, "P4", "not_a_list"), (5, "P5", "no_tokens")]
    skincare = spark.createDataFrame([(1, "B", "n", "Visit the shop"), (2, "B", "m", "visit us, visit."), (3, "B", "o", "Aqua"), (4, "B", "p", None)], "src_order long, Brand string, Name string, Ingredients string")
    assert sorted(rows(catalogs.skincare_dropped_listings(skincare))) == [(1, "B", "n", "redirect_text"), (2, "B", "m", "only_visit_tokens")]


def test_weighted_histogram_counts_rows(spark):
    df = spark.createDataFrame([(0.0, 2), (1.0, 1), (4.0, 3), (None, 9)], "price double, tokens int")
    repeated = df.withColumn("k", F.explode(F.sequence(F.lit(1), "tokens")))
    assert rows(stats.histogram(df, "price", 4, weight="tokens").orderBy("bin")) == rows(stats.histogram(repeated, "price", 4).orderBy("bin"))
    assert [r["count"] for r in stats.histogram(df, "price", 4, weight="tokens").orderBy("bin").collect()] == [2, 1, 0, 3]


def test_ingredient_prevalence(spark):
    names = spark.createDataFrame([("LEAD", 1), ("ZINC", 0), ("AMBER", 0)], "ingredient string, is_cmr int")
    retail = spark.createDataFrame([("P1", "LEAD", 1), ("P1", "LEAD", 1), ("P1", "AQUA", 0), ("P2", "ZINC", 1), ("P3", None, 0), ("P2", "LEAD", 1)], "product_id string, ingredient string, restricted_ingredient int")
    empty = spark.createDataFrame([], "brand string, name string, ingredient string, restricted_ingredient int")
    found = reports.ingredient_prevalence({"retail": (retail, ["product_id"]), "skincare": (empty, ["brand", "name"])}, names)
    share = pytest.approx
    assert rows(found) == [
        ("retail", "LEAD", 1, 2, share(200 / 3)), ("retail", "ZINC", 0, 1, share(100 / 3)), ("retail", "AMBER", 0, 0, 0.0),
        ("skincare", "AMBER", 0, 0, None), ("skincare", "LEAD", 1, 0, None), ("skincare", "ZINC", 0, 0, None)]
