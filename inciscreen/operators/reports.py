"""Reports over the screened product tables.

Every function takes product DataFrames and returns a lazy DataFrame. Group
keys that must ignore case and accents are first pre-aggregated on the plain
text (a hash aggregate with map-side combine), then merged on the collated key,
so the collated grouping only sees one row per distinct spelling and a hot
key is combined before any shuffle. Top-n
reports sort on a unique key last, so ties come out the same at any
partitioning, and plan as a single top-k (`TakeOrderedAndProject`).
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import mean_half_up, pct_half_up, round_half_even
from ..functions.text import fold_key
from ..settings import materialize
from .ranking import with_positions
from .screen import broadcast_if_small

# Skincare product types that the retail catalog files under Skincare.
FACIAL_TYPES = ("Moisturizer", "Cleanser", "Treatment", "Eye Cream", "Face Mask", "Sun Protect")

LISTING_COLUMNS = ("product_id", "product_name", "brand_name", "product_type", "price_usd", "rating")
RISK_LISTING_COLUMNS = LISTING_COLUMNS + ("restricted_ingredient_count", "cmr_count")
BROWSE_COLUMNS = RISK_LISTING_COLUMNS + ("has_restricted_ingredient", "has_cmr")
SKINCARE_LISTING_COLUMNS = (
    "brand", "product_name", "product_type", "price", "rating", "restricted_ingredient_count", "cmr_count",
)
SKINCARE_BROWSE_COLUMNS = SKINCARE_LISTING_COLUMNS + ("has_restricted_ingredient", "has_cmr")


def _count_flags(df: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_products"),
        F.sum("has_restricted_ingredient").cast("long").alias("restricted_products"),
        F.sum("has_cmr").cast("long").alias("cmr_products"),
    ]


def prevalence(retail: DataFrame, skincare: DataFrame) -> DataFrame:
    """Per catalog: products, products with a restricted or CMR ingredient and
    their unrounded shares."""
    parts = []
    for name, df in (("retail", retail), ("skincare", skincare)):
        parts.append(df.agg(*_count_flags(df)).select(F.lit(name).alias("catalog"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.withColumns(
        {
            "pct_restricted": F.try_divide(F.col("restricted_products") * 100.0, F.col("total_products")),
            "pct_cmr": F.try_divide(F.col("cmr_products") * 100.0, F.col("total_products")),
        }
    )


def type_summary(products: DataFrame, n: int | None = None) -> DataFrame:
    """Per exact product type: counts and unrounded shares, most restricted first."""
    out = (
        products.filter(F.col("product_type").isNotNull())
        .groupBy("product_type")
        .agg(*_count_flags(products))
        .withColumns(
            {
                "pct_restricted": F.col("restricted_products") * 100.0 / F.col("total_products"),
                "pct_cmr": F.col("cmr_products") * 100.0 / F.col("total_products"),
            }
        )
        .orderBy(F.col("pct_restricted").desc(), F.col("product_type").asc())
    )
    return out.limit(n) if n is not None else out


def ingredient_prevalence(catalogs: dict[str, tuple[DataFrame, list[str]]], substances: DataFrame) -> DataFrame:
    """Per catalog and restricted name, the products that contain it and their
    share. `catalogs` has each catalog's ingredient rows and product key. Names in no
    product are listed with 0; the share is null if the catalog has no products.

    Each catalog is parsed once and reduced to its products with their restricted
    names, so carrier ingredients in nearly every product never shuffle."""
    parts = []
    for name, (rows, key) in catalogs.items():
        restricted = F.when(F.col("restricted_ingredient") == 1, F.col("ingredient"))
        found = materialize(rows.groupBy(*key).agg(F.collect_set(restricted).alias("names")))
        counts = found.select(F.explode("names").alias("ingredient")).groupBy("ingredient").agg(F.count("*").alias("products"))
        total = found.agg(F.count("*").alias("total"))
        listed = substances.join(counts, "ingredient", "left").crossJoin(total)
        products = F.coalesce("products", F.lit(0)).cast("long")
        parts.append(listed.select(
            F.lit(name).alias("catalog"), "ingredient", "is_cmr", products.alias("products"),
            F.try_divide(products * 100.0, F.col("total")).alias("pct_products"),
        ))
    return reduce(DataFrame.unionByName, parts).orderBy("catalog", F.col("products").desc(), "ingredient")


def brand_summary(products: DataFrame, n: int = 10) -> DataFrame:
    """The n exact brand spellings with the most restricted products."""
    return (
        products.filter(F.col("brand_name").isNotNull())
        .groupBy("brand_name")
        .agg(*_count_flags(products))
        .orderBy(F.col("restricted_products").desc(), F.col("brand_name").asc())
        .limit(n)
    )


def market_metrics(products: DataFrame) -> DataFrame:
    """Mean price, rating, reviews and saves with against without a restricted
    ingredient."""
    return (
        products.groupBy("has_restricted_ingredient")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.avg("price_usd").alias("avg_price"),
            F.avg("rating").alias("avg_rating"),
            F.avg("reviews").alias("avg_reviews"),
            F.avg("loves_count").cast("double").alias("avg_loves"),
        )
        .orderBy("has_restricted_ingredient")
    )


def risk_by_type(products: DataFrame, more_than: int = 10) -> DataFrame:
    """Per product type (ignoring case and accents) with more than
    `more_than` products: counts, means and percents rounded half up exactly,
    and the worst restricted count; by restricted share, highest first."""
    plain = products.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("restricted_ingredient_count").alias("sr"),
        F.sum("cmr_count").alias("sc"),
        F.sum("has_restricted_ingredient").alias("hr"),
        F.sum("has_cmr").alias("hc"),
        F.max("restricted_ingredient_count").alias("mx"),
    )
    merged = plain.groupBy(fold_key(F.col("product_type")).alias("_fold")).agg(
        F.min("product_type").alias("product_type"),
        F.sum("n").alias("total_products"),
        F.sum("sr").alias("sr"),
        F.sum("sc").alias("sc"),
        F.sum("hr").cast("long").alias("nb_restricted_products"),
        F.sum("hc").cast("long").alias("nb_cmr_products"),
        F.max("mx").alias("max_restricted_ingredients"),
    )
    out = merged.filter(F.col("total_products") > more_than).select(
        "product_type",
        "total_products",
        mean_half_up(F.col("sr"), F.col("total_products")).alias("avg_restricted_ingredients"),
        mean_half_up(F.col("sc"), F.col("total_products")).alias("avg_cmr"),
        "nb_restricted_products",
        "nb_cmr_products",
        pct_half_up(F.col("nb_restricted_products"), F.col("total_products")).alias("pct_restricted"),
        pct_half_up(F.col("nb_cmr_products"), F.col("total_products")).alias("pct_cmr"),
        "max_restricted_ingredients",
    )
    return out.orderBy(F.col("pct_restricted").desc(), F.col("product_type").asc_nulls_first())


def api_stats_by_type(products: DataFrame, more_than: int = 10) -> DataFrame:
    """The served per-type profile: `risk_by_type` without the mean CMR count
    and the maximum."""
    return risk_by_type(products, more_than).select(
        "product_type", "total_products", "avg_restricted_ingredients", "nb_restricted_products",
        "nb_cmr_products", "pct_restricted", "pct_cmr",
    )


def _exact(price: Column) -> Column:
    """A price as the decimal it is written as, so sums are exact and do not
    depend on the order rows are added in (that is, on the partitioning)."""
    return price.cast("decimal(28,10)")


def exact_mean_half_even(total: Column, n: Column) -> Column:
    """Mean from an exact decimal total: the double nearest to the true mean,
    rounded to 2 decimals half to even on that binary value."""
    return round_half_even(F.try_divide(total, n).cast("double"))


def top_risk_brands(products: DataFrame, n: int = 10) -> DataFrame:
    """The n brands (ignoring case and accents) with the most restricted
    products, with CMR products and the mean price (half to even)."""
    plain = products.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("has_restricted_ingredient").alias("hr"),
        F.sum("has_cmr").alias("hc"),
        F.sum(_exact(F.col("price_usd"))).alias("sp"),
        F.count("price_usd").alias("np"),
    )
    merged = plain.groupBy(fold_key(F.col("brand_name")).alias("_fold")).agg(
        F.min("brand_name").alias("brand_name"),
        F.sum("n").alias("total_products"),
        F.sum("hr").cast("long").alias("nb_restricted_products"),
        F.sum("hc").cast("long").alias("nb_cmr_products"),
        F.sum("sp").alias("sp"),
        F.sum("np").alias("np"),
    )
    out = merged.filter(F.col("nb_restricted_products") >= 1).select(
        "brand_name", "total_products", "nb_restricted_products", "nb_cmr_products",
        exact_mean_half_even(F.col("sp"), F.col("np")).alias("avg_price"),
    )
    return out.orderBy(
        F.col("nb_restricted_products").desc(),
        F.col("total_products").desc(),
        fold_key(F.col("brand_name")).asc_nulls_last(),
    ).limit(n)


def _catalog_side(products: DataFrame, key: Column, price: str, integer_price: bool) -> DataFrame:
    """One catalog's side of a comparison: per collated key, product count,
    restricted share and mean price."""
    plain = products.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("has_restricted_ingredient").alias("hr"),
        F.sum(F.col(price) if integer_price else _exact(F.col(price))).alias("sp"),
        F.count(price).alias("np"),
    )
    side = plain.filter(F.col("_key").isNotNull()).groupBy(fold_key(F.col("_key")).alias("_fold")).agg(
        F.min("_key").alias("_label"),
        F.sum("n").alias("total"),
        F.sum("hr").alias("hr"),
        F.sum("sp").alias("sp"),
        F.sum("np").alias("np"),
    )
    avg = (
        mean_half_up(F.col("sp"), F.col("np"))
        if integer_price
        else exact_mean_half_even(F.col("sp"), F.col("np"))
    )
    return side.select(
        "_fold", "_label", "total", pct_half_up(F.col("hr"), F.col("total")).alias("pct"), avg.alias("avg")
    )


def _compare(retail: DataFrame, skincare: DataFrame, retail_key: Column, skincare_key: Column, label: str) -> DataFrame:
    r = _catalog_side(retail, retail_key, "price_usd", integer_price=False).alias("r")
    s = _catalog_side(skincare, skincare_key, "price", integer_price=True).alias("s")
    joined = r.join(s, F.col("r._fold") == F.col("s._fold"), "inner")
    return joined.select(
        F.col("r._label").alias(label),
        F.col("r.total").alias("total_retail"),
        F.col("r.pct").alias("pct_restricted_retail"),
        F.col("r.avg").alias("price_avg_retail"),
        F.col("s.total").alias("total_skincare"),
        F.col("s.pct").alias("pct_restricted_skincare"),
        F.col("s.avg").alias("price_avg_skincare"),
    ).orderBy(F.col("pct_restricted_retail").desc(), F.col(label).asc())


def compare_by_type(retail: DataFrame, skincare: DataFrame) -> DataFrame:
    """Both catalogs per product type present in both (case and accents ignored)."""
    return _compare(retail, skincare, F.col("product_type"), F.col("product_type"), "product_type")


def compare_by_brand(retail: DataFrame, skincare: DataFrame) -> DataFrame:
    """Both catalogs per brand present in both (case and accents ignored)."""
    return _compare(retail, skincare, F.col("brand_name"), F.col("brand"), "brand_name")


def fold_facial_types(col: Column, facial: Sequence[str] = FACIAL_TYPES, into: str = "Skincare") -> Column:
    """Skincare-catalog facial types become the retail `Skincare` category."""
    folded = fold_key(col)
    return F.when(folded.isin(*[F.lit(t) for t in facial]), F.lit(into)).otherwise(col)


def compare_by_category(retail: DataFrame, skincare: DataFrame, facial: Sequence[str] = FACIAL_TYPES) -> DataFrame:
    """`compare_by_type` after folding facial skincare types into Skincare."""
    return _compare(
        retail, skincare, F.col("product_type"), fold_facial_types(F.col("product_type"), facial), "product_type"
    )


def above_average_risk(products: DataFrame, n: int = 30) -> DataFrame:
    """Products whose restricted count is strictly above the catalog mean,
    highest first. The mean is an uncorrelated scalar subquery, evaluated
    once and broadcast."""
    mean = products.agg(F.avg("restricted_ingredient_count").alias("_m"))
    return (
        products.crossJoin(F.broadcast(mean))
        .filter(F.col("restricted_ingredient_count") > F.col("_m"))
        .orderBy(F.col("restricted_ingredient_count").desc(), F.col("product_id").asc())
        .select("product_id", "product_name", "brand_name", "product_type",
                "restricted_ingredient_count", "cmr_count")
        .limit(n)
    )


def top_values(df: DataFrame, col: str, n: int = 10, count_name: str = "rows") -> DataFrame:
    """The n most frequent non-null values of `col`, ties by value."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(col).asc())
        .limit(n)
    )


def distinct_categories(retail_raw: DataFrame) -> DataFrame:
    """Distinct exact primary categories of listings that have ingredients."""
    return retail_raw.filter(F.col("ingredients").isNotNull()).select("primary_category").distinct()


def _brand_name_order(brand: str, name: str, tie: Sequence[str]) -> list[Column]:
    return [
        fold_key(F.col(brand)).asc_nulls_first(),
        fold_key(F.col(name)).asc_nulls_first(),
        *[F.col(t).asc() for t in tie],
    ]


def catalog_listing(products: DataFrame, n: int = 100) -> DataFrame:
    """The first n products by brand then name (case and accents ignored)."""
    return (
        products.orderBy(*_brand_name_order("brand_name", "product_name", ["product_id"]))
        .select(*LISTING_COLUMNS)
        .limit(n)
    )


def most_restricted(products: DataFrame, n: int = 50) -> DataFrame:
    """The n products with the most restricted ingredient occurrences."""
    return (
        products.filter(F.col("has_restricted_ingredient") == 1)
        .orderBy(F.col("restricted_ingredient_count").desc(), F.col("product_id").asc())
        .select(*RISK_LISTING_COLUMNS)
        .limit(n)
    )


def premium_cmr(products: DataFrame, above: float = 50.0) -> DataFrame:
    """Rated products priced above `above` with a CMR ingredient, most CMR
    occurrences then highest price first."""
    return (
        products.filter(
            (F.col("has_cmr") == 1) & (F.col("price_usd") > above) & F.col("rating").isNotNull()
        )
        .orderBy(F.col("cmr_count").desc(), F.col("price_usd").desc(), F.col("product_id").asc())
        .select(*RISK_LISTING_COLUMNS)
    )


def skincare_cmr(products: DataFrame) -> DataFrame:
    """Skincare products with a CMR ingredient, most expensive first."""
    return (
        products.filter(F.col("has_cmr") == 1)
        .orderBy(F.col("price").desc(), F.col("brand").asc(), F.col("product_name").asc())
        .select(*SKINCARE_LISTING_COLUMNS)
    )


def _browse(products: DataFrame, type_col: str, brand_col: str, product_type, brand,
            order: list[Column], columns: Sequence[str], limit: int, offset: int) -> DataFrame:
    out = products
    if product_type:
        out = out.filter(fold_key(F.col(type_col)) == F.lit(product_type))
    if brand:
        out = out.filter(F.contains(fold_key(F.col(brand_col)), F.lit(brand)))
    out = out.orderBy(*order).select(*columns)
    return out.offset(offset).limit(limit) if offset else out.limit(limit)


def browse_products(products: DataFrame, product_type: str | None = None, brand: str | None = None,
                    limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of retail products, optionally of one type and with a brand
    fragment (both ignoring case and accents; the fragment is literal)."""
    return _browse(products, "product_type", "brand_name", product_type, brand,
                   _brand_name_order("brand_name", "product_name", ["product_id"]),
                   BROWSE_COLUMNS, limit, offset)


def browse_skincare_products(products: DataFrame, product_type: str | None = None, brand: str | None = None,
                             limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of skincare products, filtered and ordered like `browse_products`."""
    return _browse(products, "product_type", "brand", product_type, brand,
                   _brand_name_order("brand", "product_name", ["brand", "product_name"]),
                   SKINCARE_BROWSE_COLUMNS, limit, offset)


def in_browse_order(products: DataFrame) -> DataFrame:
    """Retail products in the order of `browse_products`, each with its `position` from 0.
    Written as a table, any page is a range of positions, which file statistics find."""
    return with_positions(products.select(*BROWSE_COLUMNS), _brand_name_order("brand_name", "product_name", ["product_id"]))


def lookup_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Products whose id equals one of `ids.product_id` ignoring case and
    accents; each product once however often its id is listed."""
    wanted = ids.select(fold_key(F.col("product_id")).alias("_id")).distinct()
    return products.join(
        broadcast_if_small(wanted), fold_key(F.col("product_id")) == F.col("_id"), "left_semi"
    ).select(*BROWSE_COLUMNS)


def named_products(products: DataFrame, order_by: Sequence[str] = ("product_id",)) -> DataFrame:
    """Products that have a name, all columns, sorted by `order_by`."""
    return products.filter(F.col("product_name").isNotNull()).orderBy(*[F.col(c).asc() for c in order_by])


# Reference SQL (DuckDB, over the raw tables) for the reports, built on the
# product-table CTEs. Case- and accent-insensitive keys are
# strip_accents(lower(x)); exact rounding is done in integers.
def _reference_sql() -> dict[str, str]:
    from ..functions.sql_text import fold, mean_half_even_binary
    from .screen import with_products

    def pct(num: str, den: str) -> str:
        return f"((2000 * ({num}) + ({den})) // (2 * ({den}))) / 10.0"

    def mean2(total: str, n: str) -> str:
        return f"((200 * ({total}) + ({n})) // (2 * ({n}))) / 100.0"

    counts = ("count(*)::BIGINT AS total_products, sum(has_restricted_ingredient)::BIGINT AS restricted_products, "
              "sum(has_cmr)::BIGINT AS cmr_products")
    shares = ("restricted_products * 100.0::DOUBLE / total_products AS pct_restricted, "
              "cmr_products * 100.0::DOUBLE / total_products AS pct_cmr")
    risk = f"""SELECT min(product_type) AS product_type, count(*)::BIGINT AS total_products,
        {mean2('sum(restricted_ingredient_count)', 'count(*)')} AS avg_restricted_ingredients,
        {mean2('sum(cmr_count)', 'count(*)')} AS avg_cmr,
        sum(has_restricted_ingredient)::BIGINT AS nb_restricted_products, sum(has_cmr)::BIGINT AS nb_cmr_products,
        {pct('sum(has_restricted_ingredient)', 'count(*)')} AS pct_restricted,
        {pct('sum(has_cmr)', 'count(*)')} AS pct_cmr,
        max(restricted_ingredient_count) AS max_restricted_ingredients
      FROM retail_products GROUP BY {fold('product_type')} HAVING count(*) > 10"""

    def side(table: str, key: str, price: str, integer_price: bool) -> str:
        avg = (mean2(f"sum({price})", f"count({price})") if integer_price
               else mean_half_even_binary(f"sum({price}::DECIMAL(28,10))", f"count({price})"))
        return f"""SELECT {fold(key)} AS k, min({key}) AS label, count(*)::BIGINT AS total,
            {pct('sum(has_restricted_ingredient)', 'count(*)')} AS pct, {avg} AS avg
          FROM {table} WHERE {key} IS NOT NULL GROUP BY {fold(key)}"""

    folded_type = (
        "CASE WHEN " + fold("product_type") + " IN ("
        + ", ".join("'" + t.lower() + "'" for t in FACIAL_TYPES)
        + ") THEN 'Skincare' ELSE product_type END"
    )

    def compare(label: str, rkey: str, skey_table: str, skey: str) -> str:
        return f"""SELECT r.label AS {label}, r.total AS total_retail, r.pct AS pct_restricted_retail, r.avg AS price_avg_retail,
               s.total AS total_skincare, s.pct AS pct_restricted_skincare, s.avg AS price_avg_skincare
        FROM ({side('retail_products', rkey, 'price_usd', False)}) r
        JOIN ({side(skey_table, skey, 'price', True)}) s ON r.k = s.k
        ORDER BY pct_restricted_retail DESC, {label}"""

    listing = "product_id, product_name, brand_name, product_type, price_usd, rating"
    risk_listing = listing + ", restricted_ingredient_count, cmr_count"
    bodies = {
        "prevalence": f"""SELECT 'retail' AS catalog, {counts}, {shares} FROM (SELECT * FROM retail_products)
            UNION ALL SELECT 'skincare', {counts}, {shares} FROM (SELECT * FROM skincare_products)""",
        "type_summary": f"""SELECT product_type, {counts},
              sum(has_restricted_ingredient) * 100.0::DOUBLE / count(*) AS pct_restricted,
              sum(has_cmr) * 100.0::DOUBLE / count(*) AS pct_cmr
            FROM retail_products WHERE product_type IS NOT NULL GROUP BY product_type
            ORDER BY pct_restricted DESC, product_type""",
        "brand_summary": f"""SELECT brand_name, {counts} FROM retail_products WHERE brand_name IS NOT NULL
            GROUP BY brand_name ORDER BY restricted_products DESC, brand_name LIMIT 10""",
        "market_metrics": """SELECT has_restricted_ingredient, count(*)::BIGINT AS products, avg(price_usd) AS avg_price,
              avg(rating) AS avg_rating, avg(reviews) AS avg_reviews, avg(loves_count)::DOUBLE AS avg_loves
            FROM retail_products GROUP BY has_restricted_ingredient ORDER BY has_restricted_ingredient""",
        "risk_by_type": f"SELECT * FROM ({risk}) ORDER BY pct_restricted DESC, product_type",
        "api_stats_by_type": f"""SELECT product_type, total_products, avg_restricted_ingredients, nb_restricted_products,
              nb_cmr_products, pct_restricted, pct_cmr FROM ({risk}) ORDER BY pct_restricted DESC, product_type""",
        "top_risk_brands": f"""SELECT brand_name, total_products, nb_restricted_products, nb_cmr_products, avg_price FROM (
              SELECT min(brand_name) AS brand_name, {fold('min(brand_name)')} AS k, count(*)::BIGINT AS total_products,
                sum(has_restricted_ingredient)::BIGINT AS nb_restricted_products, sum(has_cmr)::BIGINT AS nb_cmr_products,
                {mean_half_even_binary("sum(price_usd::DECIMAL(28,10))", "count(price_usd)")} AS avg_price
              FROM retail_products GROUP BY {fold('brand_name')} HAVING sum(has_restricted_ingredient) >= 1)
            ORDER BY nb_restricted_products DESC, total_products DESC, k NULLS LAST LIMIT 10""",
        "above_average_risk": """SELECT product_id, product_name, brand_name, product_type, restricted_ingredient_count, cmr_count
            FROM retail_products WHERE restricted_ingredient_count > (SELECT avg(restricted_ingredient_count) FROM retail_products)
            ORDER BY restricted_ingredient_count DESC, product_id LIMIT 30""",
        "top_ingredients": """SELECT ingredient, count(*)::BIGINT AS rows FROM retail_rows WHERE ingredient IS NOT NULL
            GROUP BY ingredient ORDER BY rows DESC, ingredient LIMIT 10""",
        "most_restricted": f"""SELECT {risk_listing} FROM retail_products WHERE has_restricted_ingredient = 1
            ORDER BY restricted_ingredient_count DESC, product_id LIMIT 50""",
        "premium_cmr": f"""SELECT {risk_listing} FROM retail_products
            WHERE has_cmr = 1 AND price_usd > 50 AND rating IS NOT NULL
            ORDER BY cmr_count DESC, price_usd DESC, product_id""",
        "skincare_cmr": """SELECT brand, product_name, product_type, price, rating, restricted_ingredient_count, cmr_count
            FROM skincare_products WHERE has_cmr = 1 ORDER BY price DESC, brand, product_name""",
        "named_products": "SELECT * FROM retail_products WHERE product_name IS NOT NULL ORDER BY product_id",
        "named_skincare_products": """SELECT * FROM skincare_products WHERE product_name IS NOT NULL
            ORDER BY brand, product_name""",
    }
    out = {name: with_products(body) for name, body in bodies.items()}
    for name, args in {
        "compare_by_type": ("product_type", "product_type", "skincare_products", "product_type"),
        "compare_by_brand": ("brand_name", "brand_name", "skincare_products", "brand"),
        "compare_by_category": ("product_type", "product_type",
                                f"(SELECT * REPLACE ({folded_type} AS product_type) FROM skincare_products)",
                                "product_type"),
    }.items():
        out[name] = with_products(compare(*args))
    return out


REPORT_SQL = _reference_sql()
