import math
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from inciscreen.operators import reports, stats
from inciscreen.plans import screening


@pytest.fixture(scope="module")
def products(spark, sf001):
    return screening.retail_products(spark, sf001)


@pytest.fixture(scope="module")
def pdf(products):
    return products.toPandas()


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s.lower()) if unicodedata.category(c) != "Mn")


def half_up(x, places):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_risk_by_type(products, pdf):
    got = reports.risk_by_type(products).toPandas()
    d = pdf.assign(k=pdf.product_type.map(fold))
    exp = []
    for _, g in d.groupby("k", dropna=False):
        n = len(g)
        if n <= 10:
            continue
        exp.append((min(g.product_type.dropna()), n,
                    half_up(Decimal(int(g.has_restricted_ingredient.sum()) * 100) / n, 1),
                    half_up(Decimal(int(g.restricted_ingredient_count.sum())) / n, 2),
                    int(g.restricted_ingredient_count.max())))
    exp.sort(key=lambda r: (-r[2], r[0]))
    rows = list(zip(got.product_type, got.total_products, got.pct_restricted, got.avg_restricted_ingredients,
                    got.max_restricted_ingredients))
    assert rows == exp


def test_top_risk_brands(products, pdf):
    got = reports.top_risk_brands(products, 10).toPandas()
    d = pdf.assign(k=pdf.brand_name.map(fold))
    exp = []
    for k, g in d.groupby("k", dropna=False):
        r = int(g.has_restricted_ingredient.sum())
        if r < 1:
            continue
        price = g.price_usd.dropna()
        exact = sum(Fraction(Decimal(repr(x))) for x in price) / len(price) if len(price) else None
        avg = round(float(exact), 2) if exact is not None else None
        k = k if isinstance(k, str) else None
        exp.append((min(g.brand_name.dropna()) if g.brand_name.notna().any() else None, len(g), r, avg, k))
    exp.sort(key=lambda r: (-r[2], -r[1], r[4] is None, r[4] or ""))
    exp = exp[:10]
    assert list(got.brand_name) == [e[0] for e in exp]
    assert list(got.nb_restricted_products) == [e[2] for e in exp]
    assert list(got.avg_price) == [e[3] for e in exp]


def test_listing_and_top_k_are_stable_across_partitionings(products):
    a = reports.catalog_listing(products).collect()
    b = reports.catalog_listing(products.repartition(7)).collect()
    assert a == b
    assert reports.most_restricted(products).collect() == reports.most_restricted(products.repartition(3)).collect()


def test_above_average_risk(products, pdf):
    got = reports.above_average_risk(products).toPandas()
    m = pdf.restricted_ingredient_count.mean()
    exp = pdf[pdf.restricted_ingredient_count > m].sort_values(
        ["restricted_ingredient_count", "product_id"], ascending=[False, True]).head(30)
    assert list(got.product_id) == list(exp.product_id)


def test_browse_filters_ignore_case_and_accents(products, pdf):
    got = reports.browse_products(products, product_type="SKINCARE", brand="oreline", limit=500).toPandas()
    exp = pdf[(pdf.product_type.map(fold) == "skincare") & pdf.brand_name.map(lambda b: b is not None and "oreline" in fold(b))]
    assert set(got.product_id) == set(exp.product_id)
    page2 = reports.browse_products(products, limit=5, offset=5).toPandas()
    all10 = reports.browse_products(products, limit=10).toPandas()
    assert list(page2.product_id) == list(all10.product_id[5:])


def test_lookup_products_once_per_id(spark, products):
    ids = spark.createDataFrame([("p100002",), ("P100002",), ("nope",)], "product_id string")
    got = reports.lookup_products(products, ids).collect()
    assert [r.product_id for r in got] == ["P100002"]


def test_statistics_match_pandas(products, pdf):
    rated = products.filter("rating is not null")
    r = pdf[pdf.rating.notna()]
    s = stats.distribution_summary(rated).toPandas().set_index("column")
    x = r.rating
    assert math.isclose(s.loc["rating", "median"], x.median(), rel_tol=1e-12)
    assert math.isclose(s.loc["rating", "q1"], x.quantile(0.25), rel_tol=1e-12)
    assert math.isclose(s.loc["rating", "skewness"], x.skew(), rel_tol=1e-9)
    h = stats.histogram(rated, "rating", 30).toPandas().sort_values("bin")
    counts, _ = np.histogram(x, bins=30)
    assert list(h["count"]) == list(counts)
    c = stats.correlation_matrix(rated).toPandas()
    assert len(c) == 36
    v = c[(c.column_a == "price_usd") & (c.column_b == "rating")]["corr"].iloc[0]
    assert math.isclose(v, r[["price_usd", "rating"]].dropna().corr().iloc[0, 1], rel_tol=1e-9)
    bands = stats.rating_by_price_band(rated).toPandas()
    assert list(bands.band) == [1, 2, 3, 4, 5]
    assert bands.n.sum() == ((r.price_usd > 0) & (r.price_usd <= 1000)).sum()


def test_box_stats_whiskers(products, pdf):
    rated = products.filter("rating is not null")
    got = stats.box_stats(rated).toPandas()
    overall = got[got.product_type.isna()].iloc[0]
    x = pdf.rating.dropna()
    q1, q3 = x.quantile(0.25), x.quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert overall.lower_whisker == x[x >= lo].min()
    assert overall.upper_whisker == x[x <= hi].max()
    assert overall.outliers == ((x < lo) | (x > hi)).sum()


def test_ttest_matches_formula(products, pdf):
    got = stats.rating_ttest_by_restriction(products).first()
    r = pdf[pdf.rating.notna()]
    a, b = r[r.has_restricted_ingredient == 1].rating, r[r.has_restricted_ingredient != 1].rating
    sp2 = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert math.isclose(got.t, t, rel_tol=1e-9)
    assert 0 <= got.p_value <= 1


def test_compare_by_brand_joins_spellings(spark):
    # Made-up product tables: one brand spelt two ways across the catalogs.
    retail = spark.createDataFrame(
        [("P1", "Crème Co", "Skincare", 86.5, 1), ("P2", "crème co", "Skincare", 86.75, 0)],
        "product_id string, brand_name string, product_type string, price_usd double, has_restricted_ingredient int",
    )
    skin = spark.createDataFrame(
        [("CREME CO", "A", "Moisturizer", 10, 1), ("CREME CO", "B", "Cleanser", 11, 1), ("OTHER", "C", "Toner", 3, 0)],
        "brand string, product_name string, product_type string, price long, has_restricted_ingredient int",
    )
    got = reports.compare_by_brand(retail, skin).collect()
    assert len(got) == 1
    row = got[0]
    assert row.brand_name == "Crème Co" and row.total_retail == 2 and row.total_skincare == 2
    assert row.pct_restricted_retail == 50.0 and row.price_avg_retail == 86.62 and row.price_avg_skincare == 10.5
    cat = reports.compare_by_category(retail, skin).collect()
    assert [(r.product_type, r.total_skincare) for r in cat] == [("Skincare", 2)]


def test_approx_quantiles_are_values_near_the_exact_rank(products, pdf):
    got = stats.approx_quantiles(products).toPandas()
    for row in got.itertuples(index=False):
        vals = np.sort(pdf[pdf.product_type == row.product_type][row.column].dropna().to_numpy())
        assert row.n == len(vals)
        for q, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert v in vals
            target = math.ceil(q * len(vals))
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
        assert row.q1 <= row.median <= row.q3
