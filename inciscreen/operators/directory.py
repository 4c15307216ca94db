"""One directory of all ingredient names: who uses them and what is known about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingredient_directory(uses: dict[str, tuple[DataFrame, list[str]]], names: DataFrame, cleaned: DataFrame, links: DataFrame) -> DataFrame:
    """One row per ingredient name found anywhere; names are compared exactly, null and
    empty ones left out.

    `uses` gives for each column of counts the ingredient rows and the key of what is
    counted, once however often it repeats a name. `names` are the restricted names,
    `cleaned` the list they come from, with the kinds of product it speaks of, and `links`
    the encyclopedia's links and descriptions. Each source is reduced to one row per name
    before all are put together, so common names don't pile up."""
    parts = []
    for column, (rows, key) in uses.items():
        parts.append(rows.select("ingredient", *key).distinct().groupBy("ingredient").agg(F.count("*").alias(column)))
    parts.append(names.select("ingredient", F.lit(1).alias("is_restricted"), "is_cmr"))
    parts.append(cleaned.groupBy("ingredient").agg(F.sort_array(F.collect_set("product_type")).alias("scopes")).join(names, "ingredient", "left_semi"))
    parts.append(links.select("ingredient", "link", "description"))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("ingredient != ''")
    count = lambda column, kind: F.coalesce(F.max(column), F.lit(0)).cast(kind).alias(column)
    return found.groupBy("ingredient").agg(
        *(count(column, "long") for column in uses), count("is_restricted", "int"), count("is_cmr", "int"),
        F.coalesce(F.max("scopes"), F.array().cast("array<string>")).alias("scopes"),
        F.max("link").alias("link"), F.max("description").alias("description"),
    )
