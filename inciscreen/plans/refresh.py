"""Keep the published retail product table up to date without screening everything again.

A store holds what earlier runs found: a signature of every listing, one folded row per
screened listing with its distinct ingredient names, the products rolled up from them and
the restricted names. A refresh compares signatures and names, screens only the listings
that changed or hold a name whose restriction changed, and rolls up only their products;
everything else is copied. Each refresh writes a folder of its own and then adds one row
to the table of versions. Readers follow the newest row, so a refresh that stops half-way
changes nothing for them and can simply be run again. Refreshes of one store must not
overlap.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogs, screen, substances
from ..settings import materialize, spread
from ..sources.sinks import write_table
from ..sources.tables import read_if_exists

#: Columns of the raw catalog that the product table depends on.
USED_COLUMNS = (
    "product_id", "product_name", "brand_name", "ingredients", "primary_category", "secondary_category",
    "price_usd", "rating", "reviews", "loves_count",
)
#: Relative difference up to which two numbers count as equal.
TOLERANCE = 1e-9


def _newest(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version; (0, None) for a new store."""
    versions = read_if_exists(spark, os.path.join(store, "versions"))
    row = versions.orderBy(F.desc("number")).first() if versions else None
    return (row.number, row.folder) if row else (0, None)


def published_products(spark: SparkSession, store: str) -> DataFrame:
    """The product table as the last complete refresh left it."""
    number, folder = _newest(spark, store)
    if folder is None:
        raise ValueError(f"no products were published under {store}")
    return screen.retail_product_table(spark.read.parquet(os.path.join(store, folder, "products")))


def _signatures(retail: DataFrame) -> DataFrame:
    """(src_order, copies, signature) of the rows of each listing. The hash skips nulls,
    so it is told where they are."""
    row = F.xxhash64(*USED_COLUMNS, *(F.col(c).isNull() for c in USED_COLUMNS)).cast("decimal(20,0)")
    return retail.groupBy("src_order").agg(F.count("*").alias("copies"), F.sum(row).alias("signature"))


def _differing(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Values of `key` whose rows differ between two tables with the same columns."""
    values = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in new.columns))
    joined = old.alias("old").join(new.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    return joined.where(~values("old").eqNullSafe(values("new"))).select(F.coalesce(f"old.{key}", f"new.{key}").alias(key))


def _changed(column: str, kind: str) -> Column:
    before, after = F.col(f"before.{column}"), F.col(f"after.{column}")
    if kind != "double":
        return ~before.eqNullSafe(after)
    near = F.abs(before - after) <= TOLERANCE * F.greatest(F.abs(before), F.abs(after))
    return ~(before.eqNullSafe(after) | F.coalesce(near, F.lit(False)))


def product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products `added`, `removed` or `changed` between two rollups, with their counts of
    restricted and CMR ingredients on either side."""
    joined = before.alias("before").join(after.alias("after"), F.col("before.product_id") == F.col("after.product_id"), "full")
    differs = F.lit(False)
    for column, kind in after.dtypes:
        differs = differs | _changed(column, kind)
    change = F.when(F.col("before.product_id").isNull(), "added").when(F.col("after.product_id").isNull(), "removed").when(differs, "changed")
    counts = [F.col(f"{side}.{column}_count").alias(f"{name}_{side}") for name, column in (("restricted", "restricted_ingredient"), ("cmr", "cmr")) for side in ("before", "after")]
    return joined.select(F.coalesce("before.product_id", "after.product_id").alias("product_id"), change.alias("change"), *counts).where("change is not null")


def refresh_products(retail: DataFrame, substance_list: DataFrame, store: str) -> DataFrame:
    """Bring the product table in `store` up to date with a catalog export and a raw
    regulatory list; returns the products that changed (see `product_changes`).

    The table then equals one screened from these two alone. On a new store everything
    is screened and added. Repeating a refresh changes nothing."""
    spark = retail.sparkSession
    number, folder = _newest(spark, store)
    target = os.path.join(store, uuid.uuid4().hex)
    path = lambda name: os.path.join(target, name)
    old = lambda name, like: spark.read.parquet(os.path.join(store, folder, name)) if folder else like.limit(0)

    names = write_table(substances.substance_sets(substances.clean_substance_list(substance_list)), path("names"))
    signatures = write_table(_signatures(retail), path("signatures"))
    moved = _differing(old("signatures", signatures), signatures, "src_order")
    if folder:
        renamed = screen.broadcast_if_small(materialize(_differing(old("names", names), names, "ingredient")))
        held = old("listings", names).select("src_order", F.explode("names").alias("ingredient"))
        moved = moved.union(held.join(renamed, "ingredient", "left_semi").select("src_order")).distinct()
    moved = screen.broadcast_if_small(materialize(moved))

    rows = catalogs.explode_retail_ingredients(spread(retail.join(moved, "src_order", "left_semi")))
    screened = materialize(screen.fold_retail_listings(screen.flag_ingredients(rows, names), F.collect_set("ingredient").alias("names")))
    stored = old("listings", screened)
    listings = write_table(stored.join(moved, "src_order", "left_anti").unionByName(screened), path("listings"))

    owners = stored.join(moved, "src_order", "left_semi").select("product_id").union(screened.select("product_id")).distinct()
    owners = screen.broadcast_if_small(materialize(owners))
    rolled = materialize(screen.rollup_retail_listings(listings.join(owners, "product_id", "left_semi")))
    products = old("products", rolled)
    write_table(products.join(owners, "product_id", "left_anti").unionByName(rolled), path("products"))
    changes = write_table(product_changes(products.join(owners, "product_id", "left_semi"), rolled), path("changes"))
    version = spark.createDataFrame([(number + 1, os.path.basename(target))], "number long, folder string")
    version.coalesce(1).write.mode("append").parquet(os.path.join(store, "versions"))
    return changes
