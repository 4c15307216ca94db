"""Flagging ingredient rows against the list and rolling them up to products.

Matching is a broadcast hash join against the distinct restricted names: the
list has a fixed, small size (checked before broadcasting), and a broadcast
join keeps the very common carrier ingredients (water is in nearly every
listing) from piling into one shuffle partition. The rollup to products is the
single shuffle of the catalog; every aggregate is partial, so a product with
a huge number of rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import shuffled

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 500_000

RETAIL_PRODUCT_COLUMNS = (
    "product_id", "product_name", "brand_name", "product_type", "price_usd", "rating",
    "reviews", "loves_count", "restricted_ingredient_count", "cmr_count",
    "has_restricted_ingredient", "has_cmr", "restricted_pct", "cmr_pct", "reviews_per_product",
)
SKINCARE_PRODUCT_COLUMNS = (
    "brand", "product_name", "product_type", "price", "rating", "restricted_ingredient_count",
    "cmr_count", "has_restricted_ingredient", "has_cmr", "restricted_pct", "cmr_pct",
)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after checking that it has at most
    `max_rows` rows; a larger side is left to a shuffle join, where adaptive
    execution splits skewed partitions."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return shuffled(df)


def flag_ingredients(rows: DataFrame, substances: DataFrame, key: str = "ingredient") -> DataFrame:
    """Add 0/1 `restricted_ingredient` and `cmr` by exact match of `key`
    against the names of `substances` (columns ingredient, is_cmr).

    A left join on a set with unique names keeps the row count; a null token
    matches nothing and gets 0.
    """
    names = substances.select(
        F.col("ingredient").alias("_match"), F.col("is_cmr").alias("_is_cmr")
    )
    joined = rows.join(broadcast_if_small(names), rows[key] == F.col("_match"), "left")
    return joined.withColumns(
        {
            "restricted_ingredient": F.col("_match").isNotNull().cast("int"),
            "cmr": F.coalesce(F.col("_is_cmr"), F.lit(0)).cast("int"),
        }
    ).drop("_match", "_is_cmr")


def _first_non_null(col: str, order: Column) -> Column:
    """Value of `col` on the earliest row (by `order`) where it is not null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), order)).alias(col)


def _risk_counts() -> list[Column]:
    return [
        F.sum("restricted_ingredient").cast("long").alias("restricted_ingredient_count"),
        F.sum("cmr").cast("long").alias("cmr_count"),
    ]


def _with_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "has_restricted_ingredient": (F.col("restricted_ingredient_count") > 0).cast("int"),
            "has_cmr": (F.col("cmr_count") > 0).cast("int"),
        }
    )


def percent_of_max(products: DataFrame) -> DataFrame:
    """`restricted_pct` and `cmr_pct`: each count over the table-wide maximum
    of that count, times 100; null when the maximum is 0.

    The maxima are one global aggregate joined back as a broadcast single row;
    no window without a partition, so nothing funnels into one task. `products`
    is read twice, so it should be a materialised table, not a long plan.
    """
    maxima = products.agg(
        F.max("restricted_ingredient_count").alias("_max_r"), F.max("cmr_count").alias("_max_c")
    )
    out = products.crossJoin(F.broadcast(maxima))
    return out.withColumns(
        {
            "restricted_pct": F.try_divide(F.col("restricted_ingredient_count"), F.col("_max_r")) * 100,
            "cmr_pct": F.try_divide(F.col("cmr_count"), F.col("_max_c")) * 100,
        }
    ).drop("_max_r", "_max_c")


def retail_product_table(rolled: DataFrame) -> DataFrame:
    """The published retail product table from a materialised rollup: adds
    the percent-of-maximum columns and fixes the column order."""
    return percent_of_max(rolled).select(*RETAIL_PRODUCT_COLUMNS)


def skincare_product_table(rolled: DataFrame) -> DataFrame:
    """The published skincare product table from a materialised rollup."""
    return percent_of_max(rolled).select(*SKINCARE_PRODUCT_COLUMNS)


def _mean(low: str, high: str, total: Column, count: Column) -> Column:
    """Mean of a group; where all its values are equal, that value itself, which
    a sum and a division would round."""
    return F.when(F.min(low) == F.max(high), F.min(low)).otherwise(F.try_divide(total, count))


def fold_retail_listings(flagged: DataFrame, *more: Column) -> DataFrame:
    """One row per retail listing from its flagged ingredient rows: attributes, number
    of rows and of flagged ones, and the aggregates `more`.

    Every listing attribute is the same on all rows of the listing, so this is a
    hash aggregate keyed by the listing and its attributes, with only numeric
    buffers (the rows of a listing sit together in one partition, so this combines
    before any shuffle)."""
    return (
        flagged.filter(F.col("product_id").isNotNull())
        .groupBy(
            "product_id", "src_order", "product_name", "brand_name", "product_type", "price_usd",
            "loves_count", "reviews", "rating",
        )
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("restricted_ingredient").alias("_r"),
            F.sum("cmr").alias("_c"),
            *more,
        )
    )


def rollup_retail_listings(listings: DataFrame) -> DataFrame:
    """One row per product_id from folded listings, before the percent-of-maximum
    columns (see `retail_product_table`).

    Text, price and saves take the first non-null value in (src_order,
    position) order; rating is the mean over rows; reviews the sum over rows
    (reviews x tokens, 0 if all null) and `reviews_per_product` the first
    non-null value; counts are occurrences. Only listing rows reach this
    aggregate, whose "first" values keep text buffers.
    """
    order = F.col("src_order")
    rated_rows = F.when(F.col("rating").isNotNull(), F.col("_n"))
    agg = listings.groupBy("product_id").agg(
        _first_non_null("product_name", order),
        _first_non_null("brand_name", order),
        _first_non_null("product_type", order),
        _first_non_null("price_usd", order),
        _mean("rating", "rating", F.sum(F.col("rating") * F.col("_n")), F.sum(rated_rows)).alias("rating"),
        F.coalesce(F.sum(F.col("reviews") * F.col("_n")), F.lit(0.0)).alias("reviews"),
        _first_non_null("loves_count", order),
        F.sum("_r").cast("long").alias("restricted_ingredient_count"),
        F.sum("_c").cast("long").alias("cmr_count"),
        F.min_by(F.col("reviews"), F.when(F.col("reviews").isNotNull(), order)).alias("reviews_per_product"),
    )
    return _with_flags(agg)


def rollup_retail(flagged: DataFrame) -> DataFrame:
    """One row per product_id from flagged retail ingredient rows."""
    return rollup_retail_listings(fold_retail_listings(flagged))


def rollup_skincare(flagged: DataFrame) -> DataFrame:
    """One row per (brand, name), compared exactly; listings sharing both
    merge and their counts add. Type and price take the first non-null value,
    rating is the mean rank over rows (0.0 is a value).

    Type and price are the same on every row of a listing, so the token rows
    are first folded into one row per listing by a hash aggregate keyed by the
    listing and those attributes (the rows of a listing sit together in one
    partition, so this combines before any shuffle); only listing rows reach
    the aggregate that picks the first values.
    """
    listings = (
        flagged.filter(F.col("brand").isNotNull() & F.col("name").isNotNull())
        .groupBy("brand", "name", "src_order", "product_type", "price")
        .agg(
            F.sum("restricted_ingredient").alias("_r"),
            F.sum("cmr").alias("_c"),
            F.sum("rank").alias("_rank_sum"),
            F.count("rank").alias("_rank_n"),
            F.min("rank").alias("_rank_low"),
            F.max("rank").alias("_rank_high"),
        )
    )
    order = F.col("src_order")
    agg = (
        listings.groupBy("brand", "name")
        .agg(
            _first_non_null("product_type", order),
            _first_non_null("price", order),
            _mean("_rank_low", "_rank_high", F.sum("_rank_sum"), F.sum("_rank_n")).alias("rating"),
            F.sum("_r").cast("long").alias("restricted_ingredient_count"),
            F.sum("_c").cast("long").alias("cmr_count"),
        )
        .withColumnRenamed("name", "product_name")
    )
    return _with_flags(agg)


# Reference SQL (DuckDB, over the raw tables) for both product tables, built
# on the tokenised-catalog CTEs.
PRODUCT_CTES = """
retail_rolled AS (
  SELECT product_id,
    arg_min(product_name, k) FILTER (WHERE product_name IS NOT NULL) AS product_name,
    arg_min(brand_name, k) FILTER (WHERE brand_name IS NOT NULL) AS brand_name,
    arg_min(product_type, k) FILTER (WHERE product_type IS NOT NULL) AS product_type,
    arg_min(price_usd, k) FILTER (WHERE price_usd IS NOT NULL) AS price_usd,
    avg(rating) AS rating,
    coalesce(sum(reviews), 0)::DOUBLE AS reviews,
    arg_min(loves_count, k) FILTER (WHERE loves_count IS NOT NULL) AS loves_count,
    sum(restricted_ingredient)::BIGINT AS restricted_ingredient_count,
    sum(cmr)::BIGINT AS cmr_count,
    arg_min(reviews, k) FILTER (WHERE reviews IS NOT NULL) AS reviews_per_product
  FROM (SELECT *, struct_pack(a := src_order, b := position) AS k FROM retail_rows WHERE product_id IS NOT NULL)
  GROUP BY product_id
),
retail_products AS (
  SELECT product_id, product_name, brand_name, product_type, price_usd, rating, reviews, loves_count,
    restricted_ingredient_count, cmr_count,
    (restricted_ingredient_count > 0)::INTEGER AS has_restricted_ingredient,
    (cmr_count > 0)::INTEGER AS has_cmr,
    restricted_ingredient_count / nullif(max(restricted_ingredient_count) OVER (), 0) * 100 AS restricted_pct,
    cmr_count / nullif(max(cmr_count) OVER (), 0) * 100 AS cmr_pct,
    reviews_per_product
  FROM retail_rolled
),
skincare_rolled AS (
  SELECT brand, name AS product_name,
    arg_min(product_type, k) FILTER (WHERE product_type IS NOT NULL) AS product_type,
    arg_min(price, k) FILTER (WHERE price IS NOT NULL) AS price,
    avg(rank) AS rating,
    sum(restricted_ingredient)::BIGINT AS restricted_ingredient_count,
    sum(cmr)::BIGINT AS cmr_count
  FROM (SELECT *, struct_pack(a := src_order, b := position) AS k FROM skincare_rows
        WHERE brand IS NOT NULL AND name IS NOT NULL)
  GROUP BY brand, name
),
skincare_products AS (
  SELECT brand, product_name, product_type, price, rating, restricted_ingredient_count, cmr_count,
    (restricted_ingredient_count > 0)::INTEGER AS has_restricted_ingredient,
    (cmr_count > 0)::INTEGER AS has_cmr,
    restricted_ingredient_count / nullif(max(restricted_ingredient_count) OVER (), 0) * 100 AS restricted_pct,
    cmr_count / nullif(max(cmr_count) OVER (), 0) * 100 AS cmr_pct
  FROM skincare_rolled
)"""


def with_products(body: str, extra_ctes: str = "") -> str:
    """A full reference query: list, catalogs and product tables (and any
    `extra_ctes` built on them), then `body`."""
    from .catalogs import CATALOG_CTES
    from .substances import LIST_CLEAN_CTE

    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {LIST_CLEAN_CTE},{CATALOG_CTES},{PRODUCT_CTES}{more}\n{body}"


SCREEN_RETAIL_CATALOG_SQL = with_products("SELECT * FROM retail_products")
SCREEN_SKINCARE_CATALOG_SQL = with_products("SELECT * FROM skincare_products")
