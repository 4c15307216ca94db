"""Descriptive statistics of the product tables: the numbers behind the
exploratory charts, mostly computed as single-pass aggregates.

Exact quartiles are found by rank among the counted values (see `ranking`), with
bounded memory; `approx_quantiles` needs one pass only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions.numeric import t_test_p_value
from ..settings import materialize
from .ranking import exact_percentiles
from .screen import broadcast_if_small

# Price bands, right-closed: (band, label, lower exclusive, upper inclusive).
PRICE_BANDS = (
    (1, "Budget", 0.0, 20.0),
    (2, "Mid-Range", 20.0, 40.0),
    (3, "Premium", 40.0, 60.0),
    (4, "Luxury", 60.0, 100.0),
    (5, "Ultra-Luxury", 100.0, 1000.0),
)

CORRELATION_COLUMNS = (
    "price_usd", "restricted_ingredient_count", "cmr_count", "has_restricted_ingredient", "has_cmr", "rating",
)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: declared type, row count, null count and null percent.
    One aggregate pass over the table, then an unpivot of its single row."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    out = one.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
    return out.select(
        F.lit(table).alias("table"),
        "e.column",
        "e.data_type",
        "rows",
        "e.nulls",
        F.try_divide(F.col("e.nulls") * 100.0, F.col("rows")).alias("null_pct"),
    )


QUARTILES = (0.25, 0.5, 0.75)


def distribution_summary(df: DataFrame, cols: Sequence[str] = ("rating", "price_usd")) -> DataFrame:
    """Mean, median, sample std, extremes, quartiles (linear interpolation),
    IQR and adjusted sample skewness of each column's non-null values."""
    entries = F.array(*(F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("x")) for c in cols))
    quartiles = exact_percentiles(df.select(F.inline(entries)), QUARTILES).select("key", "q")
    parts = []
    for c in cols:
        parts.append(df.agg(
            F.lit(c).alias("column"), F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"), F.skewness(c).alias("g1"),
        ))
    both = reduce(DataFrame.unionByName, parts).join(F.broadcast(quartiles), F.col("column") == F.col("key"), "left")
    n, q = F.col("n").cast("double"), F.col("q")
    adjusted = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    return both.select(
        "column", "n", "mean", q[1].alias("median"), "std", "min", "max", q[0].alias("q1"), q[2].alias("q3"), (q[2] - q[0]).alias("iqr"),
        F.when((F.col("n") >= 3) & (F.col("std") > 0), adjusted).alias("skewness"),
    )


def histogram(df: DataFrame, col: str, bins: int, series: str | None = None, weight: str | None = None) -> DataFrame:
    """Equal-width bins from min to max (the last bin holds the maximum), all
    bins listed with zero counts included. A constant column is centred in a
    range of width 1. A row counts as often as its column `weight` says."""
    x = F.col(col)
    times = F.col(weight) if weight else F.lit(1)
    vals = df.select(x.cast("double").alias("x"), times.alias("n")).filter(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.lit(1.0) / bins)
        .otherwise((F.col("mx") - F.col("mn")) / bins).alias("w"),
    )
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    grid = grid.select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
    )
    k0 = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int")
    # Re-check the computed bin against its own edges, as the edges are listed.
    k1 = (
        F.when(F.col("x") < F.col("lo") + k0 * F.col("w"), k0 - 1)
        .when(F.col("x") >= F.col("lo") + (k0 + 1) * F.col("w"), k0 + 1)
        .otherwise(k0)
    )
    k = F.greatest(F.least(k1, F.lit(bins - 1)), F.lit(0))
    counts = vals.crossJoin(F.broadcast(rng)).groupBy(k.alias("bin")).agg(F.sum("n").alias("count"))
    out = grid.join(F.broadcast(counts), "bin", "left").select(
        F.lit(series or col).alias("series"),
        "bin", "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def box_stats(df: DataFrame, col: str = "rating", by: str = "product_type") -> DataFrame:
    """Quartiles, whiskers (furthest value within 1.5 IQR) and outlier count,
    for all rows (null group) and per non-null group."""
    vals = df.select(F.col(by).alias("g"), F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    # Each value counts in the overall group (flag `all`) and in its own group.
    tagged = vals.select(
        F.explode(F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("g")),
                          F.struct(F.lit(False).alias("all"), F.col("g").alias("g")))).alias("k"),
        "x",
    ).select("k.all", "k.g", "x").filter(F.col("all") | F.col("g").isNotNull())
    q = materialize(exact_percentiles(tagged.select(F.struct("all", "g").alias("key"), "x"), QUARTILES)).select(
        "key.all", "key.g", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fences = q.select(
        "all", "g",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"),
    )
    f = broadcast_if_small(fences.withColumnsRenamed({"all": "f_all", "g": "f_g"}))
    joined = tagged.join(f, (F.col("all") == F.col("f_all")) & F.col("g").eqNullSafe(F.col("f_g")))
    inside = (F.col("x") >= F.col("lo_f")) & (F.col("x") <= F.col("hi_f"))
    w = joined.groupBy("all", "g").agg(
        F.min(F.when(F.col("x") >= F.col("lo_f"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("hi_f"), F.col("x"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    w = w.withColumnsRenamed({"all": "w_all", "g": "w_g"})
    both = q.join(w, (F.col("all") == F.col("w_all")) & F.col("g").eqNullSafe(F.col("w_g")))
    return both.select(
        F.col("g").alias(by), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null if either is constant
    there, where `corr` divides by zero."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b)))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are
    non-null, in one aggregate pass. Null when either column is constant over
    those rows or fewer than 2; the diagonal is exactly 1 otherwise."""
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), (F.var_pop(a) if a == b else correlation(F.col(a), F.col(b))).alias(f"r{i}")]
    one = d.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        found = F.col(f"r{i}")
        r = F.when(found > 0, 1.0) if a == b else found
        for x, y in {(a, b), (b, a)}:
            entries.append(F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"),
                                    F.col(f"n{i}").cast("long").alias("n"), r.alias("corr")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def rating_by_group(df: DataFrame, groupings: Sequence[str] = (
        "product_type", "has_restricted_ingredient", "has_cmr", "restricted_ingredient_count")) -> DataFrame:
    """Mean, sample std and count of rating per value of each grouping, in one
    shuffle: each row is fanned out once per grouping and grouped on
    (grouping, value)."""
    tagged = df.select(
        F.col("rating"),
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("value")) for g in groupings
        ])).alias("k"),
    ).select("k.grouping", "k.value", "rating").filter(F.col("value").isNotNull())
    return tagged.groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
    )


def linear_trend(df: DataFrame, x: str = "price_usd", y: str = "rating") -> DataFrame:
    """Least-squares line y = slope x + intercept and Pearson r, over rows
    where both are non-null; null when x is constant or n < 2."""
    d = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    out = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        correlation(F.col(x), F.col(y)).alias("r"),
        F.var_pop(F.col(x)).alias("vx"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return out.select(
        "n",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        "r",
    )


def price_band(col: Column, bands=PRICE_BANDS) -> Column:
    """Band number of a price, null outside every band."""
    expr = None
    for band, _, lo, hi in bands:
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr


def rating_by_price_band(df: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Mean rating and count per price band, every band listed."""
    spark: SparkSession = df.sparkSession
    schema = StructType([StructField("band", IntegerType()), StructField("label", StringType())])
    labels = spark.createDataFrame([(b, lab) for b, lab, _, _ in bands], schema)
    agg = (
        df.select(price_band(F.col("price_usd"), bands).alias("band"), "rating")
        .filter(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    )
    return labels.join(F.broadcast(agg), "band", "left").select(
        "band", "label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean_rating"
    ).orderBy("band")


def pooled_t_test(n1: Column, n0: Column, m1: Column, m0: Column, v1: Column, v0: Column) -> dict[str, Column]:
    """Columns of an unpaired pooled-variance two-sided t-test from group
    sizes, means and sample variances."""
    df_ = n1 + n0 - 2
    sp2 = ((n1 - 1) * v1 + (n0 - 1) * v0) / df_
    ok = (n1 >= 2) & (n0 >= 2) & (sp2 > 0)
    t = F.when(ok, (m1 - m0) / (F.sqrt(sp2) * F.sqrt(1.0 / n1 + 1.0 / n0)))
    p = F.when(t.isNotNull(), t_test_p_value(t, df_.cast("double")))
    return {"t": t, "df": df_.cast("long"), "p_value": p, "significant": p < 0.05}


def rating_ttest_by_restriction(df: DataFrame) -> DataFrame:
    """Do products with a restricted ingredient rate differently? One pass of
    conditional aggregates, then the t statistic and its p-value."""
    g1 = F.col("has_restricted_ingredient") == 1
    r1, r0 = F.when(g1, F.col("rating")), F.when(~g1 | F.col("has_restricted_ingredient").isNull(), F.col("rating"))
    s = df.filter(F.col("rating").isNotNull()).agg(
        F.count(r1).alias("n1"), F.count(r0).alias("n0"),
        F.avg(r1).alias("mean1"), F.avg(r0).alias("mean0"),
        F.var_samp(r1).alias("v1"), F.var_samp(r0).alias("v0"),
    )
    t = pooled_t_test(F.col("n1"), F.col("n0"), F.col("mean1"), F.col("mean0"), F.col("v1"), F.col("v0"))
    return s.select(
        "n1", "n0", "mean1", "mean0",
        t["t"].alias("t"), t["df"].alias("df"), t["p_value"].alias("p_value"),
        t["significant"].alias("significant"),
    )


def approx_quantiles(df: DataFrame, by: str = "product_type", cols: Sequence[str] = ("price_usd", "rating"),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per (group, column) in bounded memory
    (Greenwald-Khanna sketches merged map-side); rank error at most n /
    `accuracy`. Columns are unpivoted first so one aggregation covers all."""
    long = df.select(
        F.col(by).alias(by),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols
        ])).alias("k"),
    ).select(by, "k.column", "k.x").filter(F.col(by).isNotNull() & F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy(by, "column").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        by, "column", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )



# Reference SQL (DuckDB, over the raw tables) for the statistics, built on the
# product-table CTEs; `rated` is the rated retail products.
def _reference_sql() -> dict[str, str]:
    from ..sources.schemas import RAW_TABLES
    from .screen import with_products

    rated = "(SELECT * FROM retail_products WHERE rating IS NOT NULL)"

    def summary(col: str) -> str:
        x = col
        return f"""SELECT '{col}' AS "column", count({x})::BIGINT AS n, avg({x}) AS mean,
              quantile_cont({x}, 0.5) AS median, stddev_samp({x}) AS std, min({x})::DOUBLE AS min,
              max({x})::DOUBLE AS max, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.75) AS q3,
              quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25) AS iqr,
              CASE WHEN count({x}) >= 3 AND stddev_samp({x}) > 0 THEN skewness({x}) END AS skewness
            FROM {rated} WHERE {x} IS NOT NULL"""

    def by(grouping: str) -> str:
        return f"""SELECT '{grouping}' AS grouping, {grouping}::VARCHAR AS value, count(*)::BIGINT AS n,
              avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
            FROM {rated} WHERE {grouping} IS NOT NULL GROUP BY {grouping}"""

    def hist(series: str, source: str, bins: int) -> str:
        return f"""SELECT '{series}' AS series, g.bin, g.lower, g.upper, coalesce(c.n, 0)::BIGINT AS count
            FROM (SELECT range::INTEGER AS bin, lo + range::INTEGER * w AS lower, lo + (range::INTEGER + 1) * w AS upper
                  FROM range({bins}), (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                                              CASE WHEN min(x) = max(x) THEN 1.0::DOUBLE / {bins}
                                                   ELSE (max(x) - min(x)) / {bins} END AS w
                                       FROM (SELECT {series}::DOUBLE AS x FROM {source} WHERE {series} IS NOT NULL))) g
            LEFT JOIN (
              SELECT greatest(least(CASE WHEN x < lo + k * w THEN k - 1 WHEN x >= lo + (k + 1) * w THEN k + 1
                                         ELSE k END, {bins - 1}), 0) AS bin, count(*) AS n
              FROM (SELECT x, lo, w, floor((x - lo) / w)::INTEGER AS k
                    FROM (SELECT {series}::DOUBLE AS x FROM {source} WHERE {series} IS NOT NULL),
                         (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                                 CASE WHEN min(x) = max(x) THEN 1.0::DOUBLE / {bins} ELSE (max(x) - min(x)) / {bins} END AS w
                          FROM (SELECT {series}::DOUBLE AS x FROM {source} WHERE {series} IS NOT NULL)))
              GROUP BY 1) c ON g.bin = c.bin"""

    pairs = [(a, b) for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i:]]
    corr_parts = []
    for a, b in pairs:
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        r = "1.0::DOUBLE" if a == b else f"corr({a}::DOUBLE, {b}::DOUBLE)"
        value = (f"CASE WHEN count(*) >= 2 AND var_pop({a}::DOUBLE) > 0 AND var_pop({b}::DOUBLE) > 0 "
                 f"THEN {r} END")
        for x, y in sorted({(a, b), (b, a)}):
            corr_parts.append(f"SELECT '{x}' AS column_a, '{y}' AS column_b, count(*)::BIGINT AS n, {value} AS corr "
                              f"FROM {rated} WHERE {both}")
    bands = " UNION ALL ".join(f"SELECT {b} AS band, '{lab}' AS label, {lo} AS lo, {hi} AS hi"
                               for b, lab, lo, hi in PRICE_BANDS)
    box_q = f"""SELECT g, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                  quantile_cont(x, 0.75) AS q3, list(x) AS xs
                FROM (SELECT product_type AS g, rating AS x FROM {rated} WHERE product_type IS NOT NULL
                      UNION ALL SELECT NULL, rating FROM {rated})
                GROUP BY g"""
    profile = {}
    for table, schema in RAW_TABLES.items():
        if table not in ("substance_list", "retail_catalog", "skincare_catalog"):
            continue
        profile[table] = " UNION ALL ".join(
            f"""SELECT '{table}' AS "table", '{f.name}' AS "column", '{f.dataType.simpleString()}' AS data_type,
                  count(*)::BIGINT AS rows, (count(*) - count("{f.name}"))::BIGINT AS nulls,
                  (count(*) - count("{f.name}")) * 100.0::DOUBLE / nullif(count(*), 0) AS null_pct FROM {table}"""
            for f in schema.fields
        )
    return {
        "distribution_summary": with_products(f"{summary('rating')} UNION ALL {summary('price_usd')}"),
        "rating_by_group": with_products(" UNION ALL ".join(
            by(g) for g in ("product_type", "has_restricted_ingredient", "has_cmr", "restricted_ingredient_count"))),
        "linear_trend": with_products(f"""SELECT count(*)::BIGINT AS n,
              CASE WHEN count(*) >= 2 AND var_pop(price_usd) > 0 THEN regr_slope(rating, price_usd) END AS slope,
              CASE WHEN count(*) >= 2 AND var_pop(price_usd) > 0 THEN regr_intercept(rating, price_usd) END AS intercept,
              CASE WHEN count(*) >= 2 AND var_pop(price_usd) > 0 AND var_pop(rating) > 0
                   THEN corr(price_usd, rating) END AS r
            FROM {rated} WHERE price_usd IS NOT NULL"""),
        "rating_by_price_band": with_products(f"""SELECT b.band, b.label, count(p.rating)::BIGINT AS n,
              avg(p.rating) AS mean_rating
            FROM ({bands}) b LEFT JOIN {rated} p ON p.price_usd > b.lo AND p.price_usd <= b.hi
            GROUP BY b.band, b.label ORDER BY b.band"""),
        "histogram": with_products(f"{hist('rating', rated, 30)} UNION ALL {hist('price_usd', 'retail_rows', 50)}"),
        "correlation_matrix": with_products(" UNION ALL ".join(corr_parts)),
        "box_stats": with_products(f"""SELECT g AS product_type, n, q1, median, q3,
              list_min(list_filter(xs, lambda v: v >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
              list_max(list_filter(xs, lambda v: v <= q3 + 1.5 * (q3 - q1))) AS upper_whisker,
              len(list_filter(xs, lambda v: v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)))::BIGINT AS outliers
            FROM ({box_q})"""),
        "profile_columns": profile["retail_catalog"],
    }


STATS_SQL = _reference_sql()
