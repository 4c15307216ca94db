"""Tokenising the two product catalogs into one row per ingredient occurrence.

Both catalogs are exploded listing by listing; nothing here shuffles. Each
row keeps the listing's `src_order` and the token `position`, so "first"
values of a product can be chosen deterministically later, whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_inci, parse_list_literal, strip_ws, title_case

# Primary categories of the retail catalog that are cosmetic products.
KEEP_CATEGORIES = (
    "Fragrance", "Bath & Body", "Hair", "Makeup", "Skincare", "Men", "Mini Size", "Gifts",
)
# Secondary categories outside beauty products (tools, candles, supplements).
EXCLUDE_CATEGORIES = (
    "Brushes & Applicators", "Candles & Home Scents", "Beauty Supplements", "Tools",
)

RETAIL_ROW_COLUMNS = (
    "src_order", "position", "product_id", "product_name", "brand_name", "product_type",
    "ingredient", "price_usd", "rating", "reviews", "loves_count",
)
SKINCARE_ROW_COLUMNS = (
    "src_order", "position", "brand", "name", "product_type", "ingredient", "price", "rank",
)


def derive_product_type(col: Column | str) -> Column:
    """Product type from a category or label: stripped and title-cased."""
    return strip_ws(title_case(col))


def category_kept(keep=KEEP_CATEGORIES, exclude=EXCLUDE_CATEGORIES) -> Column:
    """Kept primary category and a secondary category not excluded (null kept)."""
    return F.col("primary_category").isin(*keep) & ~F.coalesce(
        F.col("secondary_category").isin(*exclude), F.lit(False)
    )


def retail_tokens(parsed: Column) -> Column:
    """Every list item split at every comma, flattened into one array."""
    return F.flatten(F.transform(parsed, lambda item: F.split(item, ",", -1)))


def explode_retail_ingredients(
    retail: DataFrame,
    keep=KEEP_CATEGORIES,
    exclude=EXCLUDE_CATEGORIES,
    normalizer=normalize_inci,
) -> DataFrame:
    """Kept retail listings exploded into normalised ingredient tokens.

    Listings with null ingredients, a category outside `keep`, a secondary
    category in `exclude`, text that is not a list literal of strings, or no
    item are dropped. Positions count from 0 across the whole listing; empty
    normalised tokens stay as rows.
    """
    kept = retail.filter(F.col("ingredients").isNotNull() & category_kept(keep, exclude))
    tokens = retail_tokens(parse_list_literal("ingredients"))
    exploded = kept.select(
        "src_order", "product_id", "product_name", "brand_name",
        derive_product_type("primary_category").alias("product_type"),
        "price_usd", "rating", "reviews", "loves_count",
        F.posexplode(tokens).alias("position", "token"),
    )
    return exploded.select(
        "src_order", "position", "product_id", "product_name", "brand_name", "product_type",
        normalizer(F.col("token")).alias("ingredient"),
        "price_usd", "rating", "reviews", "loves_count",
    )


def count_retail_tokens(retail: DataFrame, keep=KEEP_CATEGORIES, exclude=EXCLUDE_CATEGORIES) -> DataFrame:
    """Kept retail listings with the number of ingredient rows each gives, for
    figures per ingredient row that need no ingredient."""
    kept = retail.filter(F.col("ingredients").isNotNull() & category_kept(keep, exclude))
    counted = kept.select("src_order", "price_usd", F.size(retail_tokens(parse_list_literal("ingredients"))).alias("tokens"))
    return counted.filter(F.col("tokens") > 0)


def retail_drop_reason(keep=KEEP_CATEGORIES, exclude=EXCLUDE_CATEGORIES) -> Column:
    """The first screening rule that drops a retail listing, null if kept."""
    parsed = parse_list_literal("ingredients")
    return (
        F.when(F.col("ingredients").isNull(), "null_ingredients")
        .when(~F.coalesce(F.col("primary_category").isin(*keep), F.lit(False)), "category_not_kept")
        .when(F.coalesce(F.col("secondary_category").isin(*exclude), F.lit(False)), "category_excluded")
        .when(parsed.isNull(), "not_a_list")
        .when(F.size(retail_tokens(parsed)) == 0, "no_tokens")
    )


def retail_dropped_listings(retail: DataFrame, keep=KEEP_CATEGORIES, exclude=EXCLUDE_CATEGORIES) -> DataFrame:
    """Quarantine: one row per retail listing that yields no ingredient row,
    with the first rule that drops it."""
    return (
        retail.select("src_order", "product_id", retail_drop_reason(keep, exclude).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def skincare_tokens(col: Column | str) -> Column:
    """Comma pieces of skincare text: stripped, upper-cased, blanks dropped.
    Null text is taken as blank."""
    text = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    pieces = F.transform(F.split(text, ",", -1), lambda p: F.upper(strip_ws(p)))
    return F.filter(pieces, lambda p: p != "")


def is_redirect(col: str = "Ingredients") -> Column:
    """Listing text that is a shop redirect (`Visit ...`, case-sensitive)."""
    return F.coalesce(F.col(col).startswith("Visit"), F.lit(False))


def explode_skincare_ingredients(skincare: DataFrame) -> DataFrame:
    """Skincare listings exploded into upper-cased tokens.

    A listing with no non-blank piece keeps one row with a null token. One
    final `.` is removed from each token. Redirect listings are dropped whole,
    and tokens starting `VISIT` one by one; null tokens stay.
    """
    rows = skincare.filter(~is_redirect("Ingredients")).select(
        "src_order",
        F.col("Brand").alias("brand"),
        F.col("Name").alias("name"),
        derive_product_type("Label").alias("product_type"),
        F.col("Price").alias("price"),
        F.col("Rank").alias("rank"),
        F.posexplode_outer(skincare_tokens("Ingredients")).alias("position", "token"),
    )
    rows = rows.withColumn("position", F.coalesce("position", F.lit(0))).withColumn(
        "ingredient", F.regexp_replace("token", r"\.\z", "")
    )
    rows = rows.filter(~F.coalesce(F.col("ingredient").startswith("VISIT"), F.lit(False)))
    return rows.select(*SKINCARE_ROW_COLUMNS)


def skincare_drop_reason() -> Column:
    """Why a skincare listing yields no ingredient row, null if it yields some."""
    tokens = F.transform(skincare_tokens("Ingredients"), lambda t: F.regexp_replace(t, r"\.\z", ""))
    only_visit = (F.size(tokens) > 0) & F.forall(tokens, lambda t: t.startswith("VISIT"))
    return F.when(is_redirect("Ingredients"), "redirect_text").when(only_visit, "only_visit_tokens")


def skincare_dropped_listings(skincare: DataFrame) -> DataFrame:
    """Quarantine: skincare listings that yield no ingredient row at all."""
    return skincare.select("src_order", "Brand", "Name", skincare_drop_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# Reference SQL (DuckDB, over the raw tables) for the tokenised catalogs,
# stated independently of the Spark code above. The CTEs build on the list's
# `substance_sets` CTE.
def _quoted_sql_pattern() -> str:
    return "''(?s:(?:[^''\\\\]|\\\\.)*)''|\"(?s:(?:[^\"\\\\]|\\\\.)*)\""


def _unescape_sql(expr: str) -> str:
    """Python string-literal escapes used in the exports."""
    return (
        f"replace(replace(replace(replace(replace(replace(replace({expr}, '\\\\', chr(2)), "
        f"'\\''', ''''), '\\\"', '\"'), '\\xa0', chr(160)), '\\n', chr(10)), '\\t', chr(9)), chr(2), '\\')"
    )


def _catalog_ctes() -> str:
    from ..functions.sql_text import WS, collapse, strip, title

    keep = ", ".join(f"'{c}'" for c in KEEP_CATEGORIES)
    exclude = ", ".join(f"'{c}'" for c in EXCLUDE_CATEGORIES)
    quoted = _quoted_sql_pattern()
    fixed = f"regexp_replace(ingredients, ',{WS}*\\]{WS}*$', ']')"
    skeleton = (
        f"replace(regexp_replace(regexp_replace({fixed}, '{quoted}', chr(1), 'g'), '{WS}+', '', 'g'), "
        f"chr(1) || ',', '')"
    )
    items = f"list_transform(regexp_extract_all({fixed}, '{quoted}'), lambda q: {_unescape_sql('q[2:-2]')})"
    parsed = f"CASE WHEN {skeleton} IN ('[]', '[' || chr(1) || ']') THEN {items} END"
    ws_inner = WS[1:-1]
    inci = strip(collapse(
        f"regexp_replace(regexp_replace(upper(tok), '\\(.*?\\)', '', 'g'), '[^A-Z{ws_inner}]', '', 'g')"
    ))
    stok = f"list_filter(list_transform(string_split(coalesce(Ingredients, ''), ','), lambda p: upper({strip('p')})), lambda p: p <> '')"
    return f"""
retail_parsed AS (
  SELECT src_order, product_id, product_name, brand_name, ingredients, primary_category, secondary_category,
         {strip(title('primary_category'))} AS product_type, price_usd, rating, reviews, loves_count,
         {parsed} AS items
  FROM retail_catalog
),
retail_tokens AS (
  SELECT *, flatten(list_transform(items, lambda it: string_split(it, ','))) AS toks
  FROM retail_parsed
  WHERE ingredients IS NOT NULL AND primary_category IN ({keep})
    AND NOT coalesce(secondary_category IN ({exclude}), false)
),
retail_tok AS (
  SELECT src_order, product_id, product_name, brand_name, product_type, price_usd, rating, reviews, loves_count,
         unnest(toks) AS tok, (generate_subscripts(toks, 1) - 1)::INTEGER AS position
  FROM retail_tokens WHERE items IS NOT NULL
),
retail_rows AS (
  SELECT t.src_order, t.position, t.product_id, t.product_name, t.brand_name, t.product_type, t.ingredient,
         t.price_usd, t.rating, t.reviews, t.loves_count,
         (s.ingredient IS NOT NULL)::INTEGER AS restricted_ingredient, coalesce(s.is_cmr, 0)::INTEGER AS cmr
  FROM (SELECT *, {inci} AS ingredient FROM retail_tok) t
  LEFT JOIN substance_sets s ON t.ingredient = s.ingredient
),
retail_dropped AS (
  SELECT src_order, product_id,
    CASE WHEN ingredients IS NULL THEN 'null_ingredients'
         WHEN NOT coalesce(primary_category IN ({keep}), false) THEN 'category_not_kept'
         WHEN coalesce(secondary_category IN ({exclude}), false) THEN 'category_excluded'
         WHEN items IS NULL THEN 'not_a_list'
         WHEN len(items) = 0 THEN 'no_tokens' END AS reason
  FROM retail_parsed
),
skin_pieces AS (
  SELECT src_order, Brand AS brand, Name AS name, {strip(title('Label'))} AS product_type, Price AS price,
         Rank AS rank, Ingredients, {stok} AS toks
  FROM skincare_catalog
),
skin_tok AS (
  SELECT src_order, brand, name, product_type, price, rank,
         regexp_replace(unnest(CASE WHEN len(toks) = 0 THEN [NULL::VARCHAR] ELSE toks END), '\\.$', '') AS ingredient,
         (generate_subscripts(CASE WHEN len(toks) = 0 THEN [NULL::VARCHAR] ELSE toks END, 1) - 1)::INTEGER AS position
  FROM skin_pieces WHERE NOT coalesce(starts_with(Ingredients, 'Visit'), false)
),
skincare_rows AS (
  SELECT t.src_order, t.position, t.brand, t.name, t.product_type, t.ingredient, t.price, t.rank,
         (s.ingredient IS NOT NULL)::INTEGER AS restricted_ingredient, coalesce(s.is_cmr, 0)::INTEGER AS cmr
  FROM skin_tok t LEFT JOIN substance_sets s ON t.ingredient = s.ingredient
  WHERE NOT coalesce(starts_with(t.ingredient, 'VISIT'), false)
),
skincare_dropped AS (
  SELECT src_order, Brand, Name,
    CASE WHEN coalesce(starts_with(Ingredients, 'Visit'), false) THEN 'redirect_text'
         WHEN len(toks) > 0 AND list_bool_and(list_transform(toks, lambda t: starts_with(regexp_replace(t, '\\.$', ''), 'VISIT')))
         THEN 'only_visit_tokens' END AS reason
  FROM skin_pieces
)"""


def _with_list(body: str) -> str:
    from .substances import LIST_CLEAN_CTE

    return f"WITH {LIST_CLEAN_CTE},{CATALOG_CTES}\n{body}"


CATALOG_CTES = _catalog_ctes()
RETAIL_INGREDIENT_ROWS_SQL = _with_list("SELECT * FROM retail_rows")
SKINCARE_INGREDIENT_ROWS_SQL = _with_list("SELECT * FROM skincare_rows")
RETAIL_DROPPED_LISTINGS_SQL = _with_list("SELECT src_order, product_id, reason FROM retail_dropped WHERE reason IS NOT NULL")
SKINCARE_DROPPED_LISTINGS_SQL = _with_list("SELECT src_order, Brand AS \"Brand\", Name AS \"Name\", reason FROM skincare_dropped WHERE reason IS NOT NULL")
DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT primary_category FROM retail_catalog WHERE ingredients IS NOT NULL"
