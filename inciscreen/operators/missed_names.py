"""Restricted names that products list but screening misses: names that cleaning
spells differently on the list and in the catalogs, and names with a typing slip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_list_literal
from ..settings import materialize
from .catalogs import EXCLUDE_CATEGORIES, KEEP_CATEGORIES, retail_drop_reason, skincare_drop_reason
from .screen import broadcast_if_small, with_products

#: A comma that parts two ingredients, unlike the one in `1,2-`.
_SEPARATOR = r"(?<![0-9]),|,(?![0-9])"


def letters_and_digits(text: Column) -> Column:
    """The form of a text that ignores case, spaces and punctuation."""
    return F.upper(F.regexp_replace(text, r"[^\p{L}\p{Nd}]", ""))


def retail_listed_forms(retail: DataFrame, keep=KEEP_CATEGORIES, exclude=EXCLUDE_CATEGORIES) -> DataFrame:
    """(product_id, form) of every ingredient in the text of the kept retail listings."""
    kept = retail.where(retail_drop_reason(keep, exclude).isNull())
    pieces = F.flatten(F.transform(parse_list_literal("ingredients"), lambda item: F.split(item, _SEPARATOR, -1)))
    return kept.select("product_id", F.explode(pieces).alias("piece")).select("product_id", letters_and_digits(F.col("piece")).alias("form"))


def skincare_listed_forms(skincare: DataFrame) -> DataFrame:
    """(brand, name, form) of every ingredient in the text of the kept skincare listings."""
    kept = skincare.where(skincare_drop_reason().isNull())
    pieces = kept.select(F.col("Brand").alias("brand"), F.col("Name").alias("name"), F.explode(F.split("Ingredients", _SEPARATOR, -1)).alias("piece"))
    return pieces.select("brand", "name", letters_and_digits(F.col("piece")).alias("form"))


def missed_restricted_names(catalogs: dict[str, tuple[DataFrame, DataFrame, list[str]]], substances: DataFrame) -> DataFrame:
    """Per catalog and restricted name, the products whose text lists the name while
    none of their ingredient rows equals it, and how many of these have no restricted
    row at all, so that they would be newly restricted.

    `catalogs` has each catalog's listed forms, ingredient rows and product key; rows with
    a null in the key belong to no product. Only pieces with the form of a restricted name are shuffled."""
    forms = substances.select("ingredient", "is_cmr", letters_and_digits(F.col("ingredient")).alias("name_form")).where("name_form != ''")
    forms = broadcast_if_small(materialize(forms))
    parts = []
    for catalog, (listed, rows, key) in catalogs.items():
        listed, rows = listed.dropna(subset=key), rows.dropna(subset=key)
        named = listed.join(forms, F.col("form") == F.col("name_form")).select("ingredient", "is_cmr", *key).distinct()
        flagged = materialize(rows.where("restricted_ingredient = 1").select("ingredient", *key).distinct())
        missed = named.join(flagged, ["ingredient", *key], "left_anti")
        restricted = flagged.select(*key, F.lit(1).alias("restricted")).distinct()
        counted = missed.join(restricted, key, "left").groupBy("ingredient", "is_cmr").agg(
            F.count("*").alias("missed_products"), F.count_if(F.col("restricted").isNull()).alias("newly_restricted_products"))
        parts.append(counted.select(F.lit(catalog).alias("catalog"), "ingredient", "is_cmr", "missed_products", "newly_restricted_products"))
    return reduce(DataFrame.union, parts)


def _with_deletions(names: DataFrame, name: str) -> DataFrame:
    """`names` with a row for the whole name and one for each letter left out: `rest`,
    the place of the letter (0 for the whole name), the letter and the next one."""
    whole = F.struct(F.col(name).alias("rest"), F.lit(0).alias("at"), F.lit("").alias("letter"), F.lit("").alias("next"))
    char = lambda at: F.substring(F.col(name), at, F.lit(1))
    cut = lambda at: F.struct(
        F.concat(F.substring(F.col(name), F.lit(1), at - 1), F.substring(F.col(name), at + 1, F.length(name))).alias("rest"),
        at.alias("at"), char(at).alias("letter"), char(at + 1).alias("next"))
    places = F.filter(F.sequence(F.lit(1), F.length(name)), lambda at: char(at).rlike(r"^\p{L}"))
    return names.select("*", F.explode(F.concat(F.array(whole), F.transform(places, cut))).alias("cut")).select(*names.columns, "cut.*")


def one_slip_apart(ingredients: DataFrame, substances: DataFrame, min_length: int = 5) -> DataFrame:
    """(ingredient, restricted_name, is_cmr) of ingredients that one changed, missing or
    extra letter, or two swapped neighbouring letters, keep from being a name of
    `substances` with at least `min_length` characters.

    Two texts are one slip apart only if they are equal once a letter is left out of
    either or both, so an equality join on these shortened texts finds all slips."""
    names = substances.where(F.length("ingredient") >= min_length).select(F.col("ingredient").alias("restricted_name"), "is_cmr")
    index = _with_deletions(names, "restricted_name").withColumnsRenamed({"rest": "name_rest", "at": "name_at", "letter": "name_letter", "next": "name_next"})
    unlisted = ingredients.where("ingredient != ''").join(broadcast_if_small(substances.select("ingredient")), "ingredient", "left_anti")
    found = _with_deletions(unlisted, "ingredient").join(broadcast_if_small(materialize(index)), F.col("rest") == F.col("name_rest"))
    one_sided = (F.col("at") == 0) | (F.col("name_at") == 0)
    replaced = F.col("at") == F.col("name_at")
    later_next = F.when(F.col("at") < F.col("name_at"), F.col("next")).otherwise(F.col("name_next"))
    swapped = (F.abs(F.col("at") - F.col("name_at")) == 1) & (F.col("letter") == F.col("name_letter")) & later_next.rlike(r"^\p{L}")
    return found.where(one_sided | replaced | swapped).select("ingredient", "restricted_name", "is_cmr").distinct()


def misspelt_restricted_names(catalogs: dict[str, tuple[DataFrame, list[str]]], substances: DataFrame, min_length: int = 5) -> DataFrame:
    """Per catalog, the ingredients one typing slip away from a restricted name, with
    the number of products that have the ingredient and that have the name itself.

    `catalogs` has each catalog's ingredient rows and product key. Slips are sought among
    distinct ingredients; only rows of the names found are then counted by product."""
    parts = []
    for catalog, (rows, key) in catalogs.items():
        slips = materialize(one_slip_apart(rows.select("ingredient").distinct(), substances, min_length))
        involved = slips.select("ingredient").union(slips.select("restricted_name")).distinct()
        having = rows.dropna(subset=key).join(broadcast_if_small(involved), "ingredient", "left_semi").select("ingredient", *key).distinct()
        counts = materialize(having.groupBy("ingredient").agg(F.count("*").alias("products")))
        own = counts.select(F.col("ingredient").alias("restricted_name"), F.col("products").alias("name_products"))
        parts.append(slips.join(counts, "ingredient").join(own, "restricted_name", "left").select(
            F.lit(catalog).alias("catalog"), "ingredient", "restricted_name", "is_cmr", "products", F.coalesce("name_products", F.lit(0)).cast("long").alias("name_products")))
    return reduce(DataFrame.union, parts)


def _form_sql(text: str) -> str:
    return f"upper(regexp_replace({text}, '[^\\pL\\p{{Nd}}]', '', 'g'))"


def _listed_sql(text: str) -> str:
    # DuckDB's regular expressions can't look around: mask each comma between digits, twice as matches don't overlap
    masked = text
    for _ in range(2):
        masked = f"regexp_replace({masked}, '([0-9]),([0-9])', '\\1' || chr(3) || '\\2', 'g')"
    return f"list_transform(string_split({masked}, ','), lambda p: {_form_sql('p')})"


# Reference SQL (DuckDB, over the raw tables); a product is the list of its key's values.
MISSED_RESTRICTED_NAMES_SQL = with_products(
    f"""
    SELECT l.catalog, s.ingredient, s.is_cmr, count(*) AS missed_products,
      count(*) FILTER (WHERE (l.catalog, l.product) NOT IN (SELECT (catalog, product) FROM flagged)) AS newly_restricted_products
    FROM (SELECT DISTINCT * FROM listed WHERE form <> '') l JOIN substance_sets s ON l.form = {_form_sql('s.ingredient')}
    WHERE (l.catalog, l.product, s.ingredient) NOT IN (SELECT (catalog, product, ingredient) FROM flagged)
    GROUP BY ALL""",
    f"""
    listed AS (
      SELECT 'retail' AS catalog, [product_id] AS product, unnest(flatten(list_transform(items, lambda it: {_listed_sql('it')}))) AS form
      FROM retail_tokens WHERE items IS NOT NULL AND product_id IS NOT NULL
      UNION ALL
      SELECT 'skincare', [brand, name], unnest({_listed_sql('Ingredients')}) FROM skin_pieces
      WHERE src_order IN (SELECT src_order FROM skincare_rows) AND brand IS NOT NULL AND name IS NOT NULL
    ),
    flagged AS (
      SELECT DISTINCT 'retail' AS catalog, [product_id] AS product, ingredient FROM retail_rows WHERE restricted_ingredient = 1 AND product_id IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'skincare', [brand, name], ingredient FROM skincare_rows WHERE restricted_ingredient = 1 AND brand IS NOT NULL AND name IS NOT NULL
    )""",
)
