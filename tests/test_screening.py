import math

import pandas as pd
import pytest

import brute
from inciscreen.operators import screen
from inciscreen.plans import screening


def _records(path):
    df = pd.read_parquet(path)
    return [{k: (None if (isinstance(v, float) and math.isnan(v)) else v) for k, v in r.items()}
            for r in df.astype(object).where(df.notna(), None).to_dict("records")]


def _same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _compare(spark_rows, expected, key):
    got = {tuple(r[k] for k in key): r for r in spark_rows}
    exp = {tuple(r[k] for k in key): r for r in expected}
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        for col, v in e.items():
            assert _same(g[col], v), (k, col, g[col], v)


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(data_dir):
    lst = brute.clean_list(_records(f"{data_dir}/substance_list.parquet"))
    sets = brute.substance_sets(lst)
    retail = brute.retail_rows(_records(f"{data_dir}/retail_catalog.parquet"), sets)
    skin = brute.skincare_rows(_records(f"{data_dir}/skincare_catalog.parquet"), sets)
    return dict(list=lst, sets=sets, retail_rows=retail, skin_rows=skin,
                retail=brute.retail_products(retail), skin=brute.skincare_products(skin))


def test_clean_list(spark, data_dir, expected):
    got = screening.substance_list_clean(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected["list"], key=str)


def test_substance_sets(spark, data_dir, expected):
    got = {r.ingredient: r.is_cmr for r in screening.substance_set(spark, data_dir).collect()}
    assert got == expected["sets"]


def test_retail_rows(spark, data_dir, expected):
    got = [r.asDict() for r in screening.retail_ingredient_rows(spark, data_dir).collect()]
    assert len(got) == len(expected["retail_rows"])
    _compare(got, expected["retail_rows"], ("src_order", "position"))


def test_skincare_rows(spark, data_dir, expected):
    got = [r.asDict() for r in screening.skincare_ingredient_rows(spark, data_dir).collect()]
    assert len(got) == len(expected["skin_rows"])
    _compare(got, expected["skin_rows"], ("src_order", "position"))


def test_retail_products(spark, data_dir, expected):
    got = [r.asDict() for r in screening.retail_products(spark, data_dir).collect()]
    _compare(got, expected["retail"], ("product_id",))


def test_skincare_products(spark, data_dir, expected):
    got = [r.asDict() for r in screening.skincare_products(spark, data_dir).collect()]
    _compare(got, expected["skin"], ("brand", "product_name"))


def test_invariants(spark, sf0001):
    from inciscreen.operators import catalogs, screen
    from inciscreen.sources.tables import read_table

    rows = catalogs.explode_retail_ingredients(read_table(spark, sf0001, "retail_catalog"))
    flagged = screen.flag_ingredients(rows, screening.substance_set(spark, sf0001))
    assert flagged.count() == rows.count()
    products = screening.retail_products(spark, sf0001)
    assert products.filter("cmr_count > restricted_ingredient_count").count() == 0
    again = screen.retail_product_table(screen.rollup_retail(flagged.repartition(5)))
    _compare([r.asDict() for r in again.collect()], [r.asDict() for r in products.collect()], ("product_id",))


def test_tables_too_large_to_broadcast_are_joined_by_shuffle(spark):
    rows, names = spark.range(20), spark.range(10).withColumnRenamed("id", "name")
    joined = screen.broadcast_if_small(names, max_rows=5)
    plan = rows.join(joined, rows["id"] == joined["name"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
