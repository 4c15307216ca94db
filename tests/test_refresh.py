"""A refreshed product table against one screened from scratch."""

import math

import pytest
from pyspark.sql import functions as F

from inciscreen.operators import screen, substances
from inciscreen.operators.catalogs import explode_retail_ingredients
from inciscreen.plans import refresh
from inciscreen.sources.tables import read_table


def from_scratch(retail, listed):
    names = substances.substance_sets(substances.clean_substance_list(listed))
    rolled = screen.rollup_retail(screen.flag_ingredients(explode_retail_ingredients(retail), names))
    return {r.product_id: r.asDict() for r in screen.retail_product_table(rolled.cache()).collect()}


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9))


def differing(before, after):
    """Change of each product, shares of the maximum left out."""
    out = {}
    for key in before.keys() | after.keys():
        if key not in before or key not in after:
            out[key] = "added" if key in after else "removed"
        elif any(not same(before[key][c], after[key][c]) for c in after[key] if not c.endswith("_pct")):
            out[key] = "changed"
    return out


@pytest.fixture(params=["sf0001", "odd_dir"])
def tables(spark, request):
    """An older and a newer version of the catalog and the list, made up for the test."""
    folder = request.getfixturevalue(request.param)
    retail, listed = read_table(spark, folder, "retail_catalog"), read_table(spark, folder, "substance_list")
    moved = F.when(F.col("src_order") % 7 == 0, F.col("rating")).otherwise(F.col("reviews"))
    old = retail.where("src_order % 9 != 0").withColumn("reviews", moved).withColumn("ingredients", F.when(F.col("src_order") % 11 != 0, F.col("ingredients")))
    return (old, listed.where("entry_no % 8 != 0")), (retail.where("src_order % 10 != 0"), listed.where("entry_no % 9 != 0"))


def test_refresh_equals_screening_from_scratch(spark, tables, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    old, new = tables
    before, after = from_scratch(*old), from_scratch(*new)
    added = refresh.refresh_products(*old, store).collect()
    assert {r.product_id: r.change for r in added} == dict.fromkeys(before, "added")

    # a refresh that stops before its end leaves the published table alone
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "product_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_products(*new, store)
    assert {r.product_id for r in refresh.published_products(spark, store).collect()} == set(before)

    changes = {r.product_id: r for r in refresh.refresh_products(*new, store).collect()}
    assert {k: r.change for k, r in changes.items()} == differing(before, after)
    assert {"added", "removed", "changed"} >= {r.change for r in changes.values()} and changes
    for key, row in changes.items():
        assert row.restricted_before == before.get(key, {}).get("restricted_ingredient_count")
        assert row.cmr_after == after.get(key, {}).get("cmr_count")
    found = {r.product_id: r.asDict() for r in refresh.published_products(spark, store).collect()}
    assert found.keys() == after.keys()
    for key, row in after.items():
        assert all(same(found[key][c], row[c]) for c in row), key
    assert refresh.refresh_products(*new, store).count() == 0


def test_nothing_published(spark, tmp_path):
    with pytest.raises(ValueError):
        refresh.published_products(spark, str(tmp_path))
