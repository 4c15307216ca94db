"""Which ingredients go with higher or lower ratings, price and type held equal.

Each ingredient is one least-squares fit, but none reads the products again. With a
constant per type, a fit depends only on sums within types, and the price is the same
column in all fits. One pass over the products and one over their distinct names give
all sums; the weight of each name then follows from a formula."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import t_test_p_value
from ..settings import materialize, shuffled
from .screen import broadcast_if_small

#: Shares of a sum of squares below this are rounding errors.
_NOTHING = 1e-9
#: Parts of the range of p-values that are ranked apart.
_BUCKETS = 1000


def _adjusted(tests: DataFrame) -> DataFrame:
    """`tests` with the Benjamini-Hochberg adjusted `p_value` over all rows. Rows are
    ranked within buckets of p-values, and a small table links the buckets."""
    bucket = F.floor(F.col("p_value") * _BUCKETS)
    rows = tests.withColumn("bucket", bucket)
    earlier, later = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    sizes = rows.groupBy(F.col("bucket").alias("b")).agg(F.count("*").alias("size")).withColumnRenamed("b", "bucket")
    offsets = sizes.withColumns({"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "all": F.sum("size").over(Window.partitionBy(F.lit(1)))}).drop("size")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("p_value", "ingredient")) + F.col("before")
    scaled = rows.join(F.broadcast(offsets), "bucket").withColumn("scaled", F.col("p_value") * F.col("all") / rank)
    least = scaled.groupBy("bucket").agg(F.min("scaled").alias("least")).withColumn("later", F.min("least").over(later)).drop("least")
    onwards = Window.partitionBy("bucket").orderBy("p_value", "ingredient").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = scaled.join(F.broadcast(least), "bucket").withColumn("adjusted_p", F.least(F.lit(1.0), F.min("scaled").over(onwards), F.col("later")))
    return found.drop("bucket", "before", "all", "scaled", "later")


def ingredient_rating_effects(products: DataFrame, rows: DataFrame, more_than: int = 10) -> DataFrame:
    """Per ingredient that more than `more_than` products have: by how much these are rated
    higher than others of the same type and price, with standard error, two-sided p-value
    and the p-value adjusted for the number of ingredients.

    `products` is the screened product table, of which rows with a rating and a price of at
    least 0 count, and `rows` its flagged ingredient rows. The price enters as ln(1 + price).
    Names whose effect can't be told, such as one that all products have, have no row."""
    usable = products.where("rating is not null and price_usd >= 0").select(
        F.col("product_id").alias("id"), F.coalesce("product_type", F.lit("")).alias("type"), F.log1p("price_usd").alias("x"), F.col("rating").alias("y"))
    middle = usable.agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
    # centred values keep the differences of sums below exact
    usable = usable.crossJoin(F.broadcast(middle)).select("id", "type", (F.col("x") - F.col("mx")).alias("x"), (F.col("y") - F.col("my")).alias("y"))
    usable = materialize(usable)
    types = materialize(usable.groupBy(F.col("type").alias("kind")).agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("y") * F.col("y")).alias("syy")))
    within = lambda total, a, b: F.sum(F.col(total) - F.col(a) * F.col(b) / F.col("n"))
    common = types.agg(F.sum("n").alias("all"), F.count("*").alias("types"), within("sxx", "sx", "sx").alias("xx"), within("sxy", "sx", "sy").alias("xy"), within("syy", "sy", "sy").alias("yy"))

    owned = rows.where("ingredient != ''").groupBy("product_id", "ingredient").agg(F.max("restricted_ingredient").alias("restricted"))
    by_type = owned.join(shuffled(usable), F.col("product_id") == F.col("id")).groupBy("ingredient", "type").agg(
        F.max("restricted").alias("restricted"), F.count("*").alias("d"), F.sum("x").alias("dx"), F.sum("y").alias("dy"))
    sums = by_type.join(broadcast_if_small(types), F.col("type") == F.col("kind")).groupBy("ingredient").agg(
        F.max("restricted").cast("int").alias("is_restricted"), F.sum("d").alias("products"),
        within("d", "d", "d").alias("dd"), within("dx", "d", "sx").alias("dx"), within("dy", "d", "sy").alias("dy"))
    sums = sums.where(F.col("products") > more_than).crossJoin(F.broadcast(common))

    priced = F.col("xx") > _NOTHING * F.col("all")
    less_price = lambda total, a, b: F.col(total) - F.when(priced, F.col(a) * F.col(b) / F.col("xx")).otherwise(0.0)
    own: Column = less_price("dd", "dx", "dx")
    fits = sums.withColumns({"own": own, "with_y": less_price("dy", "dx", "xy"), "left": less_price("yy", "xy", "xy"), "df": F.col("all") - F.col("types") - priced.cast("int") - 1})
    fits = fits.where((F.col("own") > _NOTHING * F.col("products")) & (F.col("df") > 0)).withColumn("effect", F.col("with_y") / F.col("own"))
    error = F.sqrt((F.col("left") - F.col("effect") * F.col("with_y")) / F.col("df") / F.col("own"))
    tests = fits.withColumn("std_error", error).where(F.col("std_error") > 0)
    tests = tests.withColumn("p_value", t_test_p_value(F.col("effect") / F.col("std_error"), F.col("df").cast("double")))
    # the adjustment reads the tests several times
    return _adjusted(materialize(tests.select("ingredient", "is_restricted", "products", "effect", "std_error", "p_value")))
