"""Report and statistics jobs over the screened product tables.

Each function takes the session and the raw-table folder and returns the report as a
lazy DataFrame. The catalogs are screened first (see `screening`), unless `published`
names the product tables that `screen_and_publish` has written: {"retail": path,
"skincare": path}. Then only those are read, but for the price histogram, which counts
listings, and lookups without given ids.
`run_report_queries` runs the saved report set and writes each result as
headed CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogs, matching, reports, stats
from ..settings import output_root, spread
from ..sources import sinks
from ..sources.tables import read_table
from .screening import (
    rated_retail_products,
    retail_ingredient_rows,
    retail_products,
    skincare_ingredient_rows,
    skincare_products,
    substance_set,
)

#: Paths of published product tables by catalog.
Published = dict[str, str] | None


def prevalence(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.prevalence(retail_products(spark, data_dir, published), skincare_products(spark, data_dir, published))


def type_summary(spark: SparkSession, data_dir: str, n: int | None = None, published: Published = None) -> DataFrame:
    return reports.type_summary(retail_products(spark, data_dir, published), n)


def skincare_type_summary(spark: SparkSession, data_dir: str, n: int | None = None, published: Published = None) -> DataFrame:
    return reports.type_summary(skincare_products(spark, data_dir, published), n)


def ingredient_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    retail, skincare = retail_ingredient_rows(spark, data_dir), skincare_ingredient_rows(spark, data_dir)
    return reports.ingredient_prevalence(
        {"retail": (retail, ["product_id"]), "skincare": (skincare, ["brand", "name"])}, substance_set(spark, data_dir)
    )


def brand_summary(spark: SparkSession, data_dir: str, n: int = 10, published: Published = None) -> DataFrame:
    return reports.brand_summary(retail_products(spark, data_dir, published), n)


def market_metrics(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.market_metrics(retail_products(spark, data_dir, published))


def risk_by_type(spark: SparkSession, data_dir: str, more_than: int = 10, published: Published = None) -> DataFrame:
    return reports.risk_by_type(retail_products(spark, data_dir, published), more_than)


def api_stats_by_type(spark: SparkSession, data_dir: str, more_than: int = 10, published: Published = None) -> DataFrame:
    return reports.api_stats_by_type(retail_products(spark, data_dir, published), more_than)


def top_risk_brands(spark: SparkSession, data_dir: str, n: int = 10, published: Published = None) -> DataFrame:
    return reports.top_risk_brands(retail_products(spark, data_dir, published), n)


def compare_by_type(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.compare_by_type(retail_products(spark, data_dir, published), skincare_products(spark, data_dir, published))


def compare_by_brand(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.compare_by_brand(retail_products(spark, data_dir, published), skincare_products(spark, data_dir, published))


def compare_by_category(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.compare_by_category(retail_products(spark, data_dir, published), skincare_products(spark, data_dir, published))


def above_average_risk(spark: SparkSession, data_dir: str, n: int = 30, published: Published = None) -> DataFrame:
    return reports.above_average_risk(retail_products(spark, data_dir, published), n)


def top_ingredients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    rows = catalogs.explode_retail_ingredients(spread(read_table(spark, data_dir, "retail_catalog")))
    return reports.top_values(rows, "ingredient", n, "rows")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_categories(read_table(spark, data_dir, "retail_catalog"))


def catalog_listing(spark: SparkSession, data_dir: str, n: int = 100, published: Published = None) -> DataFrame:
    return reports.catalog_listing(retail_products(spark, data_dir, published), n)


def most_restricted(spark: SparkSession, data_dir: str, n: int = 50, published: Published = None) -> DataFrame:
    return reports.most_restricted(retail_products(spark, data_dir, published), n)


def premium_cmr(spark: SparkSession, data_dir: str, above: float = 50.0, published: Published = None) -> DataFrame:
    return reports.premium_cmr(retail_products(spark, data_dir, published), above)


def skincare_cmr(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.skincare_cmr(skincare_products(spark, data_dir, published))


def browse_products(spark: SparkSession, data_dir: str, product_type: str | None = None,
                    brand: str | None = None, limit: int = 50, offset: int = 0, published: Published = None) -> DataFrame:
    return reports.browse_products(retail_products(spark, data_dir, published), product_type, brand, limit, offset)


def browse_listing(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    """Retail products in browse order with their positions, written as a table that
    `browse_page` reads."""
    return sinks.write_table(reports.in_browse_order(retail_products(spark, data_dir, published)), output_root(spark, "browse_listing", "products"))


def browse_page(listing: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """The same page as `browse_products` gives without filters, from the table that
    `browse_listing` wrote. However deep the page, only the files that hold it are read."""
    held = listing.where((F.col("position") >= offset) & (F.col("position") < offset + limit))
    return held.orderBy("position").drop("position")


def browse_skincare_products(spark: SparkSession, data_dir: str, product_type: str | None = None,
                             brand: str | None = None, limit: int = 50, offset: int = 0, published: Published = None) -> DataFrame:
    return reports.browse_skincare_products(skincare_products(spark, data_dir, published), product_type, brand, limit, offset)


def lookup_products(spark: SparkSession, data_dir: str, ids: list[str] | DataFrame | None = None, published: Published = None) -> DataFrame:
    """Screened rows for a set of product ids. Without ids, every id that the
    raw catalog lists is looked up, in upper and lower case."""
    products = retail_products(spark, data_dir, published)
    if ids is None:
        raw = read_table(spark, data_dir, "retail_catalog").select("product_id")
        ids_df = raw.select(F.lower("product_id").alias("product_id")).unionByName(
            raw.select(F.upper("product_id").alias("product_id"))
        )
    elif isinstance(ids, DataFrame):
        ids_df = ids
    else:
        ids_df = spark.createDataFrame([(i,) for i in ids], "product_id string")
    return reports.lookup_products(products, ids_df)


def named_products(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.named_products(retail_products(spark, data_dir, published), ("product_id",))


def named_skincare_products(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return reports.named_products(skincare_products(spark, data_dir, published), ("brand", "product_name"))


def product_records_json(spark: SparkSession, data_dir: str, out_dir: str | None = None, published: Published = None) -> DataFrame:
    """One JSON object per retail product; also written as JSON lines."""
    out_dir = out_dir or output_root(spark, "product_records_json")
    records = sinks.json_records(retail_products(spark, data_dir, published), "product_id")
    records.select(F.col("record").alias("value")).write.mode("overwrite").text(
        os.path.join(out_dir, "retail_products.jsonl")
    )
    return records


# The saved report set, in the order it is run.
REPORT_QUERIES = (
    "catalog_listing", "most_restricted", "premium_cmr", "risk_by_type", "top_risk_brands",
    "compare_by_brand", "above_average_risk", "skincare_cmr",
)


def run_report_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None, published: Published = None) -> DataFrame:
    """Run the saved report set over the product tables (screened once and
    shared by all eight) and write each result as headed CSV named after it.
    Returns one row per report with its row count."""
    out_dir = out_dir or output_root(spark, "run_report_queries")
    retail = retail_products(spark, data_dir, published)
    skincare = skincare_products(spark, data_dir, published)
    results = {
        "catalog_listing": reports.catalog_listing(retail),
        "most_restricted": reports.most_restricted(retail),
        "premium_cmr": reports.premium_cmr(retail),
        "risk_by_type": reports.risk_by_type(retail),
        "top_risk_brands": reports.top_risk_brands(retail),
        "compare_by_brand": reports.compare_by_brand(retail, skincare),
        "above_average_risk": reports.above_average_risk(retail),
        "skincare_cmr": reports.skincare_cmr(skincare),
    }
    counts = []
    for name in REPORT_QUERIES:
        counts.append((name, sinks.write_csv(results[name], os.path.join(out_dir, name))))
    return spark.createDataFrame(counts, "query string, rows bigint")


# Statistics of the rated products.


def profile_columns(spark: SparkSession, data_dir: str, table: str = "retail_catalog") -> DataFrame:
    return stats.profile_columns(read_table(spark, data_dir, table), table)


def distribution_summary(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.distribution_summary(rated_retail_products(spark, data_dir, published), ("rating", "price_usd"))


def histogram(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    rating = stats.histogram(rated_retail_products(spark, data_dir, published), "rating", 30)
    listings = catalogs.count_retail_tokens(read_table(spark, data_dir, "retail_catalog"))
    price = stats.histogram(listings, "price_usd", 50, weight="tokens")
    return rating.unionByName(price)


def box_stats(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.box_stats(rated_retail_products(spark, data_dir, published), "rating", "product_type")


def correlation_matrix(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.correlation_matrix(rated_retail_products(spark, data_dir, published))


def rating_by_group(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.rating_by_group(rated_retail_products(spark, data_dir, published))


def linear_trend(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.linear_trend(rated_retail_products(spark, data_dir, published))


def rating_by_price_band(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.rating_by_price_band(rated_retail_products(spark, data_dir, published))


def rating_ttest_by_restriction(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.rating_ttest_by_restriction(rated_retail_products(spark, data_dir, published))


def cmr_rating_effect(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return matching.cmr_rating_effect(rated_retail_products(spark, data_dir, published))


def approx_price_quantiles(spark: SparkSession, data_dir: str, published: Published = None) -> DataFrame:
    return stats.approx_quantiles(retail_products(spark, data_dir, published), "product_type", ("price_usd", "rating"))

