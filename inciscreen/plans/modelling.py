"""Rating-model jobs: features, split, the five models, their comparison,
cross-validation, and scoring of candidate products with the saved model.

The product table is screened once and checkpointed; the feature table with
its split is checkpointed too, so every fit reads a short, materialised
plan. Only fitted parameters (coefficients, label lists, scaler constants,
per-fold errors) reach the driver.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..operators import features as feat
from ..operators import forests, models
from ..settings import materialize, output_root
from ..sources import sinks
from ..sources.tables import read_table
from .screening import rated_retail_products

TOP_BRANDS = 50
FOLDS = 10
# Independent model fits submitted at once (each is itself a distributed job).
FIT_PARALLELISM = 4


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_root(spark, "train_rating_models", __version__, tag)


class RatingData:
    """Rated products, fitted encoders and the usable feature rows with their
    train/test split, prepared once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 42, test: float = 0.2):
        self.spark = spark
        self.rated = rated_retail_products(spark, data_dir)
        self.top = feat.top_brands(self.rated, TOP_BRANDS)
        self.brands = [r.brand_name for r in self.top.collect()]
        self.labels = feat.fit_label_codes(self.rated, self.brands)
        self.stages = feat.feature_stages(self.labels, self.brands)
        x = PipelineModel(self.stages).transform(self.rated).select(
            "product_id", *feat.FEATURE_COLS, F.col("rating").cast("double").alias("rating")
        )
        self.data = materialize(feat.split_train_test(feat.usable(x, feat.FEATURE_COLS), test=test, seed=seed))
        self.train = self.data.filter(F.col("split") == "train")
        self.test = self.data.filter(F.col("split") == "test")


def fit_linear_kind(train: DataFrame, kind: str):
    """Fit scaler and linear model of `kind` on `train`; return the pipeline
    stages that score raw features (scaler, assembler, model)."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("rating").alias("s")).first()
    scaler = feat.fit_population_scaler(train)
    prep = PipelineModel([scaler, feat.assembler(True)])
    model = models.linear_estimator(kind, stats["n"], stats["s"] or 0.0).fit(prep.transform(train))
    return [scaler, feat.assembler(True), model]


def _predict(stages, rows: DataFrame) -> DataFrame:
    return PipelineModel(stages).transform(rows).select("product_id", "rating", "prediction")


def predictions(data: RatingData, kind: str) -> DataFrame:
    """Test-set predictions of one model, fitted on the training rows."""
    if kind in models.LINEAR_MODELS:
        return _predict(fit_linear_kind(data.train, kind), data.test)
    raw = feat.assembler(False)
    if kind == "random_forest":
        rows = data.data.withColumn("fold", F.when(F.col("split") == "test", 0).otherwise(1))
        return forests.held_out_predictions(rows, feat.FEATURE_COLS, 1).select("product_id", "rating", "prediction")
    if kind == "gradient_boosting":
        out = models.fit_boosting(raw.transform(data.train), raw.transform(data.test))
        return out.select("product_id", "rating", "prediction")
    raise ValueError(kind)


# Queries.


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = rated_retail_products(spark, data_dir)
    brands = [r.brand_name for r in feat.top_brands(rated, TOP_BRANDS).collect()]
    stages = feat.feature_stages(feat.fit_label_codes(rated, brands), brands)
    return feat.rating_features(rated, stages)


def top_brands(spark: SparkSession, data_dir: str, n: int = TOP_BRANDS) -> DataFrame:
    return feat.top_brands(rated_retail_products(spark, data_dir), n)


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = rated_retail_products(spark, data_dir)
    brands = [r.brand_name for r in feat.top_brands(rated, TOP_BRANDS).collect()]
    return feat.label_codes_frame(spark, feat.fit_label_codes(rated, brands))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingData(spark, data_dir).data.select("product_id", "split")


def fit_linear_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(RatingData(spark, data_dir), "linear")


def fit_ridge_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(RatingData(spark, data_dir), "ridge")


def fit_lasso_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(RatingData(spark, data_dir), "lasso")


def fit_forest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(RatingData(spark, data_dir), "random_forest")


def fit_boosting_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(RatingData(spark, data_dir), "gradient_boosting")


def train_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, RatingData]:
    """Fit all five models, write their test metrics, and save the selected
    linear model as one pipeline: brand grouping (top brands), label codes,
    feature derivation, training scaler, feature order and coefficients."""
    out_dir = out_dir or _model_dir(spark, data_dir)
    data = RatingData(spark, data_dir)
    # The five fits are independent; they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        fitted = list(pool.map(lambda kind: predictions(data, kind).withColumn("model", F.lit(kind)),
                               models.MODELS))
    preds = fitted[0]
    for p in fitted[1:]:
        preds = preds.unionByName(p)
    n_train = data.train.count()
    train_rows = spark.createDataFrame([(m, n_train) for m in models.MODELS], "model string, train_rows bigint")
    metrics = models.regression_metrics(preds, train_rows).select(
        "model", "train_rows", "test_rows", "rmse", "mae", "r2"
    )
    metrics = sinks.write_table(metrics, os.path.join(out_dir, "metrics"))
    save_linear_model(data, out_dir)
    return metrics, data


def save_linear_model(data: RatingData, out_dir: str) -> None:
    """Save the selected linear model as one pipeline (brand grouping with the
    top brands, label codes, feature derivation, training scaler, feature
    order, coefficients), plus the top brands and label codes as tables."""
    linear = PipelineModel(data.stages + fit_linear_kind(data.train, "linear"))
    linear.write().overwrite().save(os.path.join(out_dir, "linear_model"))
    sinks.write_table(data.top, os.path.join(out_dir, "top_brands"))
    sinks.write_table(feat.label_codes_frame(data.spark, data.labels), os.path.join(out_dir, "label_codes"))


def train_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_models(spark, data_dir)[0]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics, data = train_models(spark, data_dir)
    return models.leaderboard(metrics, data.rated)


def load_linear_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved linear model for this data, fitted and saved first if absent."""
    out_dir = _model_dir(spark, data_dir)
    path = os.path.join(out_dir, "linear_model")
    try:
        return PipelineModel.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        save_linear_model(RatingData(spark, data_dir), out_dir)
        return PipelineModel.load(path)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "rating_candidates")
    return c.withColumns({
        "has_restricted_ingredient": (F.col("restricted_ingredient_count") > 0).cast("int"),
        "has_cmr": (F.col("cmr_count") > 0).cast("int"),
    })


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating per candidate from the saved linear model; a product
    type without a code fails the job."""
    model = load_linear_model(spark, data_dir)
    return model.transform(_candidates(spark, data_dir)).select(
        "candidate_id", F.col("prediction").alias("predicted_rating")
    )


def price_sensitivity(spark: SparkSession, data_dir: str, lo: float = 10.0, hi: float = 150.0,
                      steps: int = 50) -> DataFrame:
    """Each candidate scored at every price of an even grid (both ends
    included), all else fixed. The grid is `steps` rows, broadcast."""
    model = load_linear_model(spark, data_dir)
    grid = spark.range(steps).select(
        F.col("id").cast("int").alias("step"),
        (F.lit(lo) + F.col("id") * F.lit((hi - lo) / (steps - 1))).alias("price_usd"),
    )
    grid = grid.withColumn("price_usd", F.when(F.col("step") == steps - 1, F.lit(hi)).otherwise(F.col("price_usd")))
    rows = _candidates(spark, data_dir).drop("price_usd").crossJoin(F.broadcast(grid))
    return model.transform(rows).select("candidate_id", "step", "price_usd", F.col("prediction").alias("predicted_rating"))


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    data = RatingData(spark, data_dir)
    lin = fit_linear_kind(data.train, "linear")[-1]
    rows = models.coefficient_rows(lin.intercept, list(lin.coefficients))
    return spark.createDataFrame(
        rows, "feature string, coefficient double, abs_rank int, top_positive boolean, top_negative boolean"
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.residual_summary(predictions(RatingData(spark, data_dir), "linear"))


def _linear_errors(rows: DataFrame, setting: str, k: int) -> list[tuple]:
    folded = materialize(models.fold_column(rows, k))
    return [(setting, fold, error) for fold, error in enumerate(models.linear_fold_errors(folded, feat.FEATURE_COLS, "rating", k))]


def _forest_errors(rows: DataFrame, setting: str, k: int) -> list[tuple]:
    """RMSE of each fold's held-out rows for a forest fitted on the others; the k
    forests grow together."""
    folded = materialize(models.fold_column(rows, k))
    err = F.col("rating") - F.col("prediction")
    held = forests.held_out_predictions(folded, feat.FEATURE_COLS, k).groupBy("fold").agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    return [(setting, r.fold, r.rmse) for r in held.collect()]


def cross_validate_rating(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Ten-fold RMSE of the linear and forest models on the training rows and
    of the linear model on all rows, with their spread."""
    data = RatingData(spark, data_dir)
    errors = []
    errors += _linear_errors(data.train, "linear_train", k)
    errors += _forest_errors(data.train, "forest_train", k)
    errors += _linear_errors(data.data, "linear_all", k)
    per_fold = spark.createDataFrame(errors, "setting string, fold int, rmse double")
    return models.fold_summary(per_fold).select(
        "setting", "fold_rmse", "mean_rmse", "std_rmse", "min_rmse", "max_rmse", "cv_pct"
    )


def cv_model_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cv_ttest(cross_validate_rating(spark, data_dir))
