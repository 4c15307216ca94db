"""Comparison of products with similar ones, so that price and type don't blur an
effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALL_TYPES = "all"


def _matched_prices(products: DataFrame) -> DataFrame:
    """One row per type and price in cents: rating sums and counts with and without
    a CMR ingredient, and the mean rating of the nearest-priced products without."""
    cmr = F.col("has_cmr") == 1
    prices = products.groupBy("product_type", F.round(F.col("price_usd") * 100).cast("long").alias("cents")).agg(
        F.count_if(cmr).alias("cmr_n"), F.coalesce(F.sum(F.when(cmr, F.col("rating"))), F.lit(0.0)).alias("cmr_sum"),
        F.count_if(~cmr).alias("n"), F.coalesce(F.sum(F.when(~cmr, F.col("rating"))), F.lit(0.0)).alias("sum"),
    )
    # both windows run over distinct prices, not products, and each in one pass
    seen = F.last(F.when(F.col("n") > 0, F.struct("cents", "n", "sum")), ignorenulls=True)
    by_type = Window.partitionBy("product_type")
    until_now = (Window.unboundedPreceding, Window.currentRow)
    near = prices.withColumns({
        "below": seen.over(by_type.orderBy("cents").rowsBetween(*until_now)),
        "above": seen.over(by_type.orderBy(F.desc("cents")).rowsBetween(*until_now)),
    })
    down, up = F.col("cents") - F.col("below.cents"), F.col("above.cents") - F.col("cents")
    both = (F.col("below.sum") + F.col("above.sum")) / (F.col("below.n") + F.col("above.n"))
    mean = (
        F.when(F.col("above").isNull() | (down < up), F.col("below.sum") / F.col("below.n"))
        .when(F.col("below").isNull() | (up < down), F.col("above.sum") / F.col("above.n"))
        .otherwise(both)
    )
    return near.withColumn("match", mean)


def cmr_rating_effect(products: DataFrame) -> DataFrame:
    """Whether products with a CMR ingredient are rated higher, per product type and
    over all types (row `all`).

    Gives the plain difference of mean ratings, and the mean difference between each
    CMR product and the products without one in its type whose price is nearest; all
    equally near ones count. Products without rating, price or type are left out."""
    usable = products.dropna(subset=["rating", "price_usd", "product_type"])
    matched = F.col("match").isNotNull()
    by_type = _matched_prices(usable).groupBy("product_type").agg(
        *(F.sum(c).alias(c) for c in ("cmr_n", "cmr_sum", "n", "sum")),
        F.coalesce(F.sum(F.when(matched, F.col("cmr_n"))), F.lit(0)).alias("matched"),
        F.sum(F.col("cmr_sum") - F.col("cmr_n") * F.col("match")).alias("difference"),
    )
    # one row for each type and one for all of them
    rows = by_type.withColumn("product_type", F.explode(F.array("product_type", F.lit(ALL_TYPES))))
    sums = rows.groupBy("product_type").agg(*(F.sum(c).alias(c) for c in by_type.columns[1:]))
    return sums.select(
        "product_type",
        F.col("cmr_n").alias("cmr_products"),
        F.col("n").alias("other_products"),
        (F.try_divide("cmr_sum", "cmr_n") - F.try_divide("sum", "n")).alias("raw_difference"),
        F.col("matched").alias("matched_products"),
        F.try_divide("difference", "matched").alias("matched_difference"),
    )
