"""What the restricted flags of a product rest on: whether the list's restrictions are
meant for its type, and how its ingredients changed from listing to listing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .screen import broadcast_if_small, with_products

#: Product types that a scope of the list covers; a scope not named here covers all.
COVERS = {
    "Hair Products": ("Hair",),
    "Shampoo": ("Hair",),
    "Nail Products": ("Makeup",),
    "Soap": ("Bath & Body", "Skincare"),
    "Oral Care": (),
}
#: Types that mix products of all kinds, so every scope covers them.
MIXED_TYPES = ("Men", "Mini Size", "Gifts")
#: Texts in place of an ingredient that name none.
NO_NAMES = ("", "#NAME?")


def in_scope_restrictions(products: DataFrame, rows: DataFrame, list_clean: DataFrame, covers: dict[str, tuple[str, ...]] = COVERS) -> DataFrame:
    """For each product with a restricted ingredient, how many of its flagged rows hold for
    its type, how many come only from entries about other kinds of product, and the names
    of the latter.

    `products` is the screened product table, `rows` its ingredient rows and `list_clean`
    the cleaned list with the scopes (`product_type`) of each name."""
    scoped = F.create_map(*(part for scope, types in covers.items() for part in (F.lit(scope), F.array(*map(F.lit, types)).cast("array<string>"))))
    types = F.when(F.map_contains_key(scoped, F.coalesce("product_type", F.lit(""))), scoped[F.col("product_type")])
    # null stands for all types, and one such scope is enough
    scopes = list_clean.select(F.col("ingredient").alias("name"), types.alias("types")).groupBy("name").agg(
        F.bool_or(F.col("types").isNull()).alias("everywhere"), F.array_distinct(F.flatten(F.collect_set("types"))).alias("types"))
    restricted = products.where("has_restricted_ingredient = 1").select(F.col("product_id").alias("id"), F.col("product_type").alias("type"))
    flagged = rows.where("restricted_ingredient = 1").groupBy("product_id", "ingredient").agg(F.count("*").alias("n"))
    joined = flagged.join(broadcast_if_small(scopes), F.col("ingredient") == F.col("name")).join(restricted, F.col("product_id") == F.col("id"))
    holds = F.col("everywhere") | F.coalesce(F.col("type").isin(*MIXED_TYPES) | F.array_contains("types", F.col("type")), F.lit(False))
    found = joined.withColumn("holds", holds).groupBy("product_id", F.col("type").alias("product_type")).agg(
        F.coalesce(F.sum(F.when(F.col("holds"), F.col("n"))), F.lit(0)).cast("long").alias("applicable_count"),
        F.coalesce(F.sum(F.when(~F.col("holds"), F.col("n"))), F.lit(0)).cast("long").alias("out_of_scope_count"),
        F.sort_array(F.collect_set(F.when(~F.col("holds"), F.col("ingredient")))).alias("out_of_scope_names"))
    applies = (F.col("applicable_count") > 0).cast("int").alias("applies")
    return found.select("product_id", "product_type", "applicable_count", "out_of_scope_count", applies, "out_of_scope_names")


def reformulated_products(catalogs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Listings whose set of ingredient names differs from that of the product's listing
    before them, with the restricted names that came in and went out.

    `catalogs` has each catalog's flagged ingredient rows and product key. Listings
    without names are passed over. A listing is one row with its names before listings of
    a product meet, and a product is as large as its listings."""
    parts = []
    for catalog, (rows, key) in catalogs.items():
        named = rows.where(~F.col("ingredient").isin(*NO_NAMES)).dropna(subset=key)
        restricted = F.when(F.col("restricted_ingredient") == 1, F.col("ingredient"))
        listings = named.groupBy("src_order", *key).agg(F.collect_set("ingredient").alias("names"), F.collect_set(restricted).alias("restricted"))
        before = lambda column: F.lag(column).over(Window.partitionBy(*key).orderBy("src_order"))
        pairs = listings.withColumns({"previous_src_order": before("src_order"), "old_names": before("names"), "old_restricted": before("restricted")})
        counted = pairs.where("previous_src_order is not null").select(
            F.lit(catalog).alias("catalog"), "src_order", "previous_src_order",
            F.size(F.array_except("names", "old_names")).cast("long").alias("added_count"),
            F.size(F.array_except("old_names", "names")).cast("long").alias("removed_count"),
            F.sort_array(F.array_except("restricted", "old_restricted")).alias("restricted_added"),
            F.sort_array(F.array_except("old_restricted", "restricted")).alias("restricted_removed"))
        parts.append(counted.where("added_count > 0 or removed_count > 0"))
    return reduce(DataFrame.union, parts)


# Reference SQL (DuckDB, over the raw tables) for both jobs.
def _covered_sql() -> str:
    named = " ".join(f"WHEN l.product_type = '{scope}' THEN p.product_type IN ('', {', '.join(repr(t) for t in types)})".replace(", )", ")") for scope, types in COVERS.items())
    return f"p.product_type IN {MIXED_TYPES} OR CASE {named} ELSE true END"


IN_SCOPE_RESTRICTIONS_SQL = with_products(
    """
    SELECT product_id, product_type, count(*) FILTER (WHERE holds) AS applicable_count, count(*) FILTER (WHERE NOT holds) AS out_of_scope_count,
      bool_or(holds)::INTEGER AS applies, coalesce(list_sort(list(DISTINCT ingredient) FILTER (WHERE NOT holds)), []) AS out_of_scope_names
    FROM judged GROUP BY product_id, product_type""",
    f"""
    judged AS (
      SELECT p.product_id, p.product_type, r.ingredient, coalesce((SELECT bool_or({_covered_sql()}) FROM list_clean l WHERE l.ingredient = r.ingredient), false) AS holds
      FROM retail_products p JOIN retail_rows r USING (product_id) WHERE r.restricted_ingredient = 1)""",
)
REFORMULATED_PRODUCTS_SQL = with_products(
    """
    SELECT catalog, src_order, previous_src_order,
      len(list_filter(names, lambda x: NOT list_contains(old, x))) AS added_count, len(list_filter(old, lambda x: NOT list_contains(names, x))) AS removed_count,
      list_sort(list_filter(names, lambda x: NOT list_contains(old, x) AND list_contains(listed, x))) AS restricted_added,
      list_sort(list_filter(old, lambda x: NOT list_contains(names, x) AND list_contains(listed, x))) AS restricted_removed
    FROM (SELECT *, lag(src_order) OVER w AS previous_src_order, lag(names) OVER w AS old FROM listing_names WINDOW w AS (PARTITION BY catalog, product ORDER BY src_order)),
      (SELECT list(ingredient) AS listed FROM substance_sets)
    WHERE list_sort(names) <> list_sort(old)""",
    """
    listing_names AS (
      SELECT 'retail' AS catalog, src_order, [product_id] AS product, list(DISTINCT ingredient) AS names
      FROM retail_rows WHERE ingredient NOT IN ('', '#NAME?') AND product_id IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'skincare', src_order, [brand, name], list(DISTINCT ingredient)
      FROM skincare_rows WHERE ingredient NOT IN ('', '#NAME?') AND brand IS NOT NULL AND name IS NOT NULL GROUP BY ALL)""",
)
