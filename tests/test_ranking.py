"""Exact percentiles, positions, pages and correlations, against NumPy and plain sorting."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from inciscreen.operators import ranking, reports, stats
from inciscreen.plans import reporting


@pytest.fixture(params=["true", "false"])
def merged_partitions(spark, request):
    """With and without merging small partitions, so ranks also cross partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_percentiles_equal_numpy(spark, merged_partitions):
    rng = random.Random(3)
    values = {
        "spread": [rng.gauss(0, 1e6) for _ in range(701)],
        "tied": [float(rng.choice([1, 1, 1, 1, 2, 5])) for _ in range(600)],
        "one": [4.25],
        "two": [1.0, 2.0],
        None: [rng.random() for _ in range(50)],
    }
    rows = [(key, x) for key, xs in values.items() for x in [*xs, None]] + [("empty", None)]
    rng.shuffle(rows)
    wanted = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    table = spark.createDataFrame(rows, "name string, x double").select(F.struct("name").alias("key"), "x")
    found = {r.key.name: r for r in ranking.exact_percentiles(table, wanted).collect()}
    assert set(found) == set(values)
    for key, xs in values.items():
        assert found[key].n == len(xs)
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(found[key].q, np.quantile(xs, wanted)))


def test_positions_follow_the_order(spark, merged_partitions):
    rng = random.Random(4)
    rows = [(rng.randrange(40), k) for k in range(500)]
    found = ranking.with_positions(spark.createDataFrame(rows, "a long, b long"), [F.desc("a"), F.col("b")]).collect()
    assert sorted((r.position, r.a, r.b) for r in found) == [(k, a, b) for k, (a, b) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))]
    assert ranking.with_positions(spark.createDataFrame([], "a long"), [F.col("a")]).count() == 0


def test_deep_pages_read_only_their_positions(spark, merged_partitions):
    rng = random.Random(5)
    text = lambda: rng.choice([None, "Crème", "CREME", "b", "Zed", ""])
    rows = [(f"P{k:03}", text(), text(), "Makeup", 1.0, None, 0, 0, 0, 0) for k in range(300)]
    schema = ("product_id string, product_name string, brand_name string, product_type string, price_usd double, rating double,"
              " restricted_ingredient_count long, cmr_count long, has_restricted_ingredient int, has_cmr int")
    products = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "listing")
    reports.in_browse_order(products).write.parquet(path)
    listing = spark.read.parquet(path)
    for limit, offset in ((50, 0), (20, 137), (50, 290), (5, 1000)):
        page = reporting.browse_page(listing, limit, offset)
        assert page.collect() == reports.browse_products(products, limit=limit, offset=offset).collect()
    plan = page._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(position,1000)" in plan and "LessThan(position,1005)" in plan


def test_correlations_with_nulls_and_constants(spark):
    rng = random.Random(6)
    rows = [(rng.random(), rng.random() if k % 3 else None, 0.1, 1.0 if k == 5 else None) for k in range(60)]
    found = {(r.column_a, r.column_b): (r.n, r["corr"]) for r in stats.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double, d double"), "abcd").collect()}
    assert len(found) == 16
    shared = [r for r in rows if r[1] is not None]
    n, r = found["a", "b"]
    assert n == 40 and math.isclose(r, np.corrcoef([x[0] for x in shared], [x[1] for x in shared])[0, 1], rel_tol=1e-9) and found["b", "a"] == (n, r)
    assert found["a", "a"] == (60, 1.0) and found["a", "c"] == found["c", "c"] == (60, None) and found["a", "d"] == found["d", "d"] == (1, None)
    flat = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (None, 5.0)], "price_usd double, rating double")
    assert tuple(stats.linear_trend(flat).first()) == (2, 0.0, 2.0, None)
