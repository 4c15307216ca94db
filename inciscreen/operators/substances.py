"""Cleaning the regulatory list of restricted substances.

The list arrives as one row per entry with several synonyms in one cell and a
free-text product scope. Cleaning turns it into one row per (name, scope) with
its CMR note, and `substance_sets` reduces that to the distinct names used for
matching. The list is small and fixed-size (hundreds of entries), so these
steps are cheap; only the final dedupe shuffles, on (ingredient, scope).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS, collapse_ws, nan_to_null, strip_ws, title_case

# Placeholder left in the list for entries that were moved or deleted.
PLACEHOLDER_NAME = "MOVED OR DELETED"


def clean_cmr_note(col: Column | str) -> Column:
    """CMR note: `nan` to null, the `equael` typo fixed, empty `()` removed, a
    literal backslash-n made a space, white space collapsed and stripped. A
    note that cleans to the empty string stays empty (still CMR)."""
    c = nan_to_null(col)
    c = F.replace(c, F.lit("equael"), F.lit("equal"))
    c = F.replace(c, F.lit("()"), F.lit(""))
    c = F.replace(c, F.lit("\\n"), F.lit(" "))
    return strip_ws(collapse_ws(c))


def normalize_synonyms(col: Column | str) -> Column:
    """Glossary names: stripped, `/` and `;` with their surrounding white
    space made `; `, white space runs made one space."""
    c = strip_ws(col)
    c = F.regexp_replace(c, rf"(?U){WS}*/{WS}*", "; ")
    c = F.regexp_replace(c, rf"(?U){WS}*;{WS}*", "; ")
    return collapse_ws(c)


def entry_names(df: DataFrame) -> Column:
    """Synonym text of an entry, falling back to the stripped chemical name."""
    return F.coalesce(normalize_synonyms("glossary_names"), strip_ws("chemical_name"))


def explode_synonyms(df: DataFrame) -> DataFrame:
    """One row per name: split at `;` and following white space, each name
    stripped and upper-cased; null names and the placeholder are dropped while
    empty names stay."""
    out = df.select(
        "*",
        F.posexplode_outer(F.split(entry_names(df), rf"(?U);{WS}*")).alias("name_pos", "raw_name"),
    )
    out = out.withColumn("ingredient", F.upper(strip_ws("raw_name")))
    return out.filter(F.col("ingredient").isNotNull() & (F.col("ingredient") != PLACEHOLDER_NAME))


def explode_product_scopes(df: DataFrame, scope_col: str = "product_scope") -> DataFrame:
    """One row per product type of the scope text.

    The text is split at `;` and at one-character markers such as `(a)`;
    pieces are stripped and title-cased (`Leave-On Products`) and blanks
    dropped. A null or blank scope keeps one row with a null type.
    """
    text = strip_ws(collapse_ws(F.replace(nan_to_null(scope_col), F.lit("\n"), F.lit(" "))))
    pieces = F.split(text, r"(?U)\(\w\)|;|\n")
    kept = F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != "")
    return df.select(
        "*", F.posexplode_outer(kept).alias("scope_pos", "scope_piece")
    ).withColumn("product_type", title_case("scope_piece"))


def clean_substance_list(raw: DataFrame) -> DataFrame:
    """The cleaned list: one row per (ingredient, product_type), keeping the
    first row in entry order (nulls compare equal) with its note, even a null
    one, so a later duplicate's note is lost."""
    names = explode_synonyms(raw.withColumn("cmr_clean", clean_cmr_note("cmr")))
    scoped = explode_product_scopes(names)
    order = F.struct("entry_no", "name_pos", "scope_pos")
    keyed = scoped.select(
        "ingredient",
        "product_type",
        F.struct(order.alias("o"), F.col("cmr_clean").alias("cmr")).alias("row"),
    )
    first = keyed.groupBy("ingredient", "product_type").agg(F.min("row").alias("row"))
    return first.select("ingredient", F.col("row.cmr").alias("cmr"), "product_type")


def substance_sets(list_clean: DataFrame) -> DataFrame:
    """Distinct restricted names with `is_cmr` 1 when any row has a non-null
    note (an empty note included)."""
    return list_clean.groupBy("ingredient").agg(
        F.max(F.col("cmr").isNotNull().cast("int")).alias("is_cmr")
    )


# Reference SQL (DuckDB, over the raw `substance_list` table) for the cleaned
# list and the substance sets, stated independently of the Spark code above.
def _list_clean_cte() -> str:
    from ..functions.sql_text import WS, collapse, nan_null, strip, title

    names = collapse(
        f"regexp_replace(regexp_replace({strip('glossary_names')}, '{WS}*/{WS}*', '; ', 'g'), "
        f"'{WS}*;{WS}*', '; ', 'g')"
    )
    cmr = strip(collapse(
        f"replace(replace(replace({nan_null('cmr')}, 'equael', 'equal'), '()', ''), '\\n', ' ')"
    ))
    scope = strip(collapse(f"replace({nan_null('product_scope')}, chr(10), ' ')"))
    kept = (
        f"list_filter(list_transform(string_split_regex({scope}, '\\(\\w\\)|;|\\n'), "
        f"lambda p: {strip('p')}), lambda p: p <> '')"
    )
    types = f"list_transform({kept}, lambda p: {title('p')})"
    return f"""
list_src AS (
  SELECT entry_no, {cmr} AS cmr,
         coalesce({names}, {strip('chemical_name')}) AS names,
         CASE WHEN {scope} IS NULL OR len({kept}) = 0 THEN [NULL::VARCHAR] ELSE {types} END AS types
  FROM substance_list
),
list_names AS (
  SELECT entry_no, cmr, types, upper({strip('n')}) AS ingredient, name_pos
  FROM (SELECT *, unnest(string_split_regex(names, ';{WS}*')) AS n,
               generate_subscripts(string_split_regex(names, ';{WS}*'), 1) AS name_pos
        FROM list_src)
),
list_scoped AS (
  SELECT entry_no, cmr, ingredient, name_pos, unnest(types) AS product_type,
         generate_subscripts(types, 1) AS scope_pos
  FROM list_names
  WHERE ingredient IS NOT NULL AND ingredient <> 'MOVED OR DELETED'
),
list_clean AS (
  SELECT ingredient, cmr, product_type FROM list_scoped
  QUALIFY row_number() OVER (PARTITION BY ingredient, product_type ORDER BY entry_no, name_pos, scope_pos) = 1
),
substance_sets AS (
  SELECT ingredient, max(CASE WHEN cmr IS NOT NULL THEN 1 ELSE 0 END)::INTEGER AS is_cmr
  FROM list_clean GROUP BY ingredient
)"""


LIST_CLEAN_CTE = _list_clean_cte()
CLEAN_SUBSTANCE_LIST_SQL = f"WITH {LIST_CLEAN_CTE}\nSELECT ingredient, cmr, product_type FROM list_clean"
SUBSTANCE_SETS_SQL = f"WITH {LIST_CLEAN_CTE}\nSELECT ingredient, is_cmr FROM substance_sets"
