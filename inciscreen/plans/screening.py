"""The screening run: regulatory list and both catalogs to product tables.

Each function takes the session and the folder holding the raw tables and
returns a lazy DataFrame; the ones named after a job also write their tables
under the shared output folder (see `inciscreen.settings`).

Plan shape at scale: the catalog is scanned with only the needed columns,
filtered before the explode, normalised row by row, matched against the
broadcast list, and rolled up in one partial + final aggregation keyed by the
product. The product table is the only thing the reports read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogs, screen, substances
from ..settings import materialize, output_root, spread
from ..sources import sinks
from ..sources.tables import read_table


def substance_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return substances.clean_substance_list(read_table(spark, data_dir, "substance_list"))


def substance_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return substances.substance_sets(substance_list_clean(spark, data_dir))


def retail_ingredient_rows(spark: SparkSession, data_dir: str, substances: DataFrame | None = None) -> DataFrame:
    rows = catalogs.explode_retail_ingredients(spread(read_table(spark, data_dir, "retail_catalog")))
    flagged = screen.flag_ingredients(rows, substances or substance_set(spark, data_dir))
    return flagged.select(*catalogs.RETAIL_ROW_COLUMNS, "restricted_ingredient", "cmr")


def skincare_ingredient_rows(spark: SparkSession, data_dir: str, substances: DataFrame | None = None) -> DataFrame:
    rows = catalogs.explode_skincare_ingredients(spread(read_table(spark, data_dir, "skincare_catalog")))
    flagged = screen.flag_ingredients(rows, substances or substance_set(spark, data_dir))
    return flagged.select(*catalogs.SKINCARE_ROW_COLUMNS, "restricted_ingredient", "cmr")


def retail_products(spark: SparkSession, data_dir: str, published: dict[str, str] | None = None) -> DataFrame:
    """The screened retail product table: read from where `screen_and_publish` published
    it if `published` is given, else screened from the raw tables."""
    if published:
        return sinks.read_published(spark, published["retail"])
    rolled = materialize(screen.rollup_retail(retail_ingredient_rows(spark, data_dir)))
    return screen.retail_product_table(rolled)


def skincare_products(spark: SparkSession, data_dir: str, published: dict[str, str] | None = None) -> DataFrame:
    """The screened skincare product table, read or screened like `retail_products`."""
    if published:
        return sinks.read_published(spark, published["skincare"])
    rolled = materialize(screen.rollup_skincare(skincare_ingredient_rows(spark, data_dir)))
    return screen.skincare_product_table(rolled)


def rated_retail_products(spark: SparkSession, data_dir: str, published: dict[str, str] | None = None) -> DataFrame:
    """Retail products that have a rating, the input of the rating statistics
    and of the rating model."""
    return retail_products(spark, data_dir, published).filter(F.col("rating").isNotNull())


# Jobs that write their results.


def clean_substance_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the list and write it as a table; return the written table."""
    out = output_root(spark, "clean_substance_list", "list_clean")
    return sinks.write_table(substance_list_clean(spark, data_dir), out)


def screen_retail_catalog_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, substances: DataFrame | None = None
) -> DataFrame:
    """Flag retail ingredient rows, write them as a side table, roll them up
    and write the product table; return the product table as written."""
    out_dir = out_dir or output_root(spark, "screen_retail_catalog")
    rows = sinks.write_table(
        retail_ingredient_rows(spark, data_dir, substances), os.path.join(out_dir, "retail_ingredients")
    )
    rolled = sinks.write_table(screen.rollup_retail(rows), os.path.join(out_dir, "retail_rollup"))
    return sinks.write_table(
        screen.retail_product_table(rolled), os.path.join(out_dir, "retail_products")
    )


def screen_skincare_catalog_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, substances: DataFrame | None = None
) -> DataFrame:
    """Flag skincare ingredient rows, write them, roll them up and write the
    product table; return the product table as written."""
    out_dir = out_dir or output_root(spark, "screen_skincare_catalog")
    rows = sinks.write_table(
        skincare_ingredient_rows(spark, data_dir, substances), os.path.join(out_dir, "skincare_ingredients")
    )
    rolled = sinks.write_table(screen.rollup_skincare(rows), os.path.join(out_dir, "skincare_rollup"))
    return sinks.write_table(
        screen.skincare_product_table(rolled), os.path.join(out_dir, "skincare_products")
    )


def retail_dropped_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_root(spark, "retail_dropped_listings", "quarantine")
    df = catalogs.retail_dropped_listings(read_table(spark, data_dir, "retail_catalog"))
    return sinks.write_table(df, out)


def skincare_dropped_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_root(spark, "skincare_dropped_listings", "quarantine")
    df = catalogs.skincare_dropped_listings(read_table(spark, data_dir, "skincare_catalog"))
    return sinks.write_table(df, out)


def _catalog_counts(name: str, products: DataFrame) -> DataFrame:
    return products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum("has_restricted_ingredient").cast("long").alias("restricted_products"),
        F.sum("has_cmr").cast("long").alias("cmr_products"),
    ).select(F.lit(name).alias("catalog"), "*")


def screen_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    published: dict[str, str] | None = None,
) -> DataFrame:
    """The whole screening run.

    Writes the cleaned list, both flagged ingredient tables, both product
    tables as headed CSV and as dashboard exports (byte-order mark, every
    field quoted), and replaces both published product tables whole. Returns
    the product counts per catalog, read from the published tables.
    """
    out_dir = out_dir or output_root(spark, "screen_and_publish")
    published = published or {
        "retail": output_root(spark, "published", "retail_products"),
        "skincare": output_root(spark, "published", "skincare_products"),
    }
    cleaned = sinks.write_table(substance_list_clean(spark, data_dir), os.path.join(out_dir, "list_clean"))
    names = materialize(substances.substance_sets(cleaned))
    retail = screen_retail_catalog_job(spark, data_dir, out_dir, names)
    skincare = screen_skincare_catalog_job(spark, data_dir, out_dir, names)
    results = []
    for name, products in (("retail", retail), ("skincare", skincare)):
        sinks.write_csv(products, os.path.join(out_dir, "csv", f"{name}_products"))
        sinks.write_dashboard_csv(products, os.path.join(out_dir, "dashboard", f"{name}_products"))
        table = sinks.publish_table(products, published[name])
        results.append(_catalog_counts(name, table))
    return results[0].unionByName(results[1])
