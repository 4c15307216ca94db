"""Screening of products fetched from the product search, which come with free
ingredient text and may be fetched many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .catalogs import skincare_tokens
from .screen import flag_ingredients


def fetched_ingredients(products: DataFrame) -> DataFrame:
    """(barcode, product_name, brand, ingredient) of fetched product rows with the
    `fetched_at` of their page. The latest one of a barcode stands whole; null and empty
    barcodes are left out. Copies are reduced to one row per barcode before the text is
    split; a product without ingredients gives one row with a null."""
    row = F.struct("fetched_at", "scan_id", "page", "position", "product_name", "brand", "ingredients_text")
    latest = products.where("barcode != ''").groupBy("barcode").agg(F.max(row).alias("p"))
    pieces = latest.select("barcode", "p.product_name", "p.brand", F.explode_outer(skincare_tokens(F.col("p.ingredients_text"))).alias("piece"))
    return pieces.withColumn("ingredient", F.regexp_replace("piece", r"\.\z", "")).drop("piece")


def screen_fetched(products: DataFrame, substances: DataFrame) -> DataFrame:
    """One row per barcode with its restricted and CMR ingredients.

    `products` are fetched product rows as in `fetched_ingredients`."""
    flagged = flag_ingredients(fetched_ingredients(products), substances)
    restricted = F.col("restricted_ingredient") == 1
    counted = flagged.groupBy("barcode", "product_name", "brand").agg(
        F.count("ingredient").alias("ingredient_count"),
        F.sum("restricted_ingredient").cast("long").alias("restricted_ingredient_count"),
        F.sum("cmr").cast("long").alias("cmr_count"),
        F.sort_array(F.collect_set(F.when(restricted, F.col("ingredient")))).alias("restricted_names"),
    )
    return counted.select(
        "barcode", "product_name", "brand", "ingredient_count", "restricted_ingredient_count", "cmr_count",
        (F.col("restricted_ingredient_count") > 0).cast("int").alias("has_restricted_ingredient"),
        (F.col("cmr_count") > 0).cast("int").alias("has_cmr"),
        "restricted_names",
    )
