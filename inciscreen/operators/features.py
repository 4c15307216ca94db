"""Rating-model features: brand grouping, label codes, the thirteen numeric
features, the reproducible split and population standardisation.

The fitted pieces (top brands, label codes, scaler constants) are small,
bounded tables (at most n brands, one code per product type, two numbers per
feature), so they are collected to the driver and baked into persistable
`pyspark.ml` stages; the per-row work stays in Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER_BRAND = "Other"

# The model's features, in the order the model sees them.
FEATURES = (
    "price_usd", "log_price", "price_per_restricted", "restricted_ingredient_count", "cmr_count",
    "has_restricted_ingredient", "has_cmr", "risk_density", "cmr_ratio", "product_type_encoded",
    "brand_encoded", "price_x_restricted", "price_x_type",
)
MODEL_INPUTS = (
    "price_usd", "restricted_ingredient_count", "cmr_count", "has_restricted_ingredient", "has_cmr",
    "product_type", "brand_name",
)

_FEATURE_SQL = """
SELECT *,
  CAST(price_usd AS DOUBLE) AS x_price_usd,
  LN(1D + price_usd) AS x_log_price,
  price_usd / (restricted_ingredient_count + 1D) AS x_price_per_restricted,
  CAST(restricted_ingredient_count AS DOUBLE) AS x_restricted_ingredient_count,
  CAST(cmr_count AS DOUBLE) AS x_cmr_count,
  CAST(has_restricted_ingredient AS DOUBLE) AS x_has_restricted_ingredient,
  CAST(has_cmr AS DOUBLE) AS x_has_cmr,
  restricted_ingredient_count / (restricted_ingredient_count + 10D) AS x_risk_density,
  cmr_count / (restricted_ingredient_count + 1D) AS x_cmr_ratio,
  CAST(product_type_encoded AS DOUBLE) AS x_product_type_encoded,
  CAST(brand_encoded AS DOUBLE) AS x_brand_encoded,
  price_usd * restricted_ingredient_count AS x_price_x_restricted,
  price_usd * product_type_encoded AS x_price_x_type
FROM __THIS__
"""
# Column holding each feature after the feature stages.
FEATURE_COLS = tuple(f"x_{f}" for f in FEATURES)


def top_brands(rated: DataFrame, n: int = 50) -> DataFrame:
    """The n most frequent exact brand names among rated products, ties by
    name; rank counts from 1. The result has at most n rows."""
    top = (
        rated.filter(F.col("brand_name").isNotNull())
        .groupBy("brand_name")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.col("products").desc(), F.col("brand_name").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("products").desc(), F.col("brand_name").asc())
    return top.withColumn("rank", F.row_number().over(w))


def fit_label_codes(rated: DataFrame, brands: Sequence[str]) -> dict[str, list[str]]:
    """Labels of both encoders in code order (code-point order): the distinct
    product types of the rated products, and the top brands plus Other."""
    types = sorted(r[0] for r in rated.select("product_type").distinct().collect() if r[0] is not None)
    return {"product_type": types, "brand": sorted(set(brands) | {OTHER_BRAND})}


def label_codes_frame(spark, labels: dict[str, list[str]]) -> DataFrame:
    rows = [(enc, lab, code) for enc, labs in labels.items() for code, lab in enumerate(labs)]
    return spark.createDataFrame(rows, "encoder string, label string, code int")


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feature_stages(labels: dict[str, list[str]], brands: Sequence[str]) -> list:
    """Stages from model inputs to the thirteen features: group rare brands
    into Other, encode type and brand (an unknown type fails the job), and
    derive the numeric features."""
    if brands:
        listed = ", ".join(_sql_string(b) for b in sorted(brands))
        group = f"CASE WHEN brand_name IN ({listed}) THEN brand_name ELSE '{OTHER_BRAND}' END"
    else:
        group = f"'{OTHER_BRAND}'"
    return [
        SQLTransformer(statement=f"SELECT *, {group} AS brand_group FROM __THIS__"),
        StringIndexerModel.from_labels(labels["product_type"], inputCol="product_type",
                                       outputCol="product_type_encoded", handleInvalid="error"),
        StringIndexerModel.from_labels(labels["brand"], inputCol="brand_group",
                                       outputCol="brand_encoded", handleInvalid="error"),
        SQLTransformer(statement=_FEATURE_SQL),
    ]


def rating_features(rated: DataFrame, stages: list) -> DataFrame:
    """The thirteen features and the rating label per rated product."""
    out = PipelineModel(stages).transform(rated)
    return out.select(
        "product_id", *[F.col(c).alias(f) for c, f in zip(FEATURE_COLS, FEATURES)], F.col("rating").cast("double")
    )


def split_train_test(features: DataFrame, key: str = "product_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """`train` or `test` per row from a hash of (seed, key) alone: the same in
    every run, at any partitioning, and independent of other rows."""
    u = F.pmod(F.xxhash64(F.lit(f"split:{seed}"), F.col(key)), F.lit(1_000_000)) / 1_000_000.0
    return features.withColumn("split", F.when(u < test, "test").otherwise("train"))


def usable(features: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with every feature present."""
    cond = F.lit(True)
    for f in cols:
        cond = cond & F.col(f).isNotNull()
    return features.filter(cond)


def fit_population_scaler(train: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> SQLTransformer:
    """Standardise by the training rows' mean and population std (a constant
    column is divided by 1), as a persistable SQL stage. One aggregate pass;
    only 2 numbers per column reach the driver."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    parts = []
    for c in cols:
        m = row[f"m_{c}"] or 0.0
        s = row[f"s_{c}"] or 0.0
        s = s if s > 0 else 1.0
        parts.append(f"({c} - {m!r}D) / {s!r}D AS z_{c[2:]}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def assembler(scaled: bool) -> VectorAssembler:
    cols = [f"z_{c}" for c in FEATURES] if scaled else list(FEATURE_COLS)
    return VectorAssembler(inputCols=cols, outputCol="features_z" if scaled else "features_raw")


# Reference SQL (DuckDB, over the raw tables) for the brand list, the label
# codes and the feature table, built on the product-table CTEs.
def _reference_sql() -> dict[str, str]:
    from .screen import with_products

    ctes = """rated AS (SELECT * FROM retail_products WHERE rating IS NOT NULL),
top AS (
  SELECT brand_name, count(*)::BIGINT AS products FROM rated WHERE brand_name IS NOT NULL
  GROUP BY brand_name ORDER BY products DESC, brand_name LIMIT 50
),
codes AS (
  SELECT 'product_type' AS encoder, product_type AS label,
         (row_number() OVER (ORDER BY product_type) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT product_type FROM rated WHERE product_type IS NOT NULL)
  UNION ALL
  SELECT 'brand', label, (row_number() OVER (ORDER BY label) - 1)::INTEGER
  FROM (SELECT brand_name AS label FROM top UNION SELECT 'Other')
)"""

    def q(body: str) -> str:
        return with_products(body, ctes)

    features = """SELECT r.product_id, r.price_usd::DOUBLE AS price_usd, ln(1 + r.price_usd) AS log_price,
        r.price_usd / (r.restricted_ingredient_count + 1) AS price_per_restricted,
        r.restricted_ingredient_count::DOUBLE AS restricted_ingredient_count, r.cmr_count::DOUBLE AS cmr_count,
        r.has_restricted_ingredient::DOUBLE AS has_restricted_ingredient, r.has_cmr::DOUBLE AS has_cmr,
        r.restricted_ingredient_count / (r.restricted_ingredient_count + 10) AS risk_density,
        r.cmr_count / (r.restricted_ingredient_count + 1) AS cmr_ratio,
        t.code::DOUBLE AS product_type_encoded, b.code::DOUBLE AS brand_encoded,
        r.price_usd * r.restricted_ingredient_count AS price_x_restricted,
        r.price_usd * t.code AS price_x_type, r.rating::DOUBLE AS rating
      FROM rated r
      JOIN (SELECT label, code FROM codes WHERE encoder = 'product_type') t ON r.product_type = t.label
      JOIN (SELECT label, code FROM codes WHERE encoder = 'brand') b
        ON b.label = CASE WHEN r.brand_name IN (SELECT brand_name FROM top) THEN r.brand_name ELSE 'Other' END"""
    return {
        "top_brands": q("SELECT brand_name, products, (row_number() OVER (ORDER BY products DESC, brand_name))"
                        "::INTEGER AS rank FROM top"),
        "label_codes": q("SELECT encoder, label, code FROM codes"),
        "rating_features": q(features),
    }


FEATURES_SQL = _reference_sql()
