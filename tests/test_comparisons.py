"""Screening of fetched products and the price-matched rating effect, on small made-up rows."""

import datetime
import random

import pytest

from inciscreen.operators.fetched import screen_fetched
from inciscreen.operators.matching import cmr_rating_effect

PRODUCT = "barcode string, fetched_at timestamp, scan_id long, page int, position int, product_name string, brand string, ingredients_text string"


def test_latest_fetch_is_screened(spark):
    rows = [
        ("1", "2024-01-01", 9, 1, 0, "old", "B", "LEAD"),
        ("1", "2024-01-02", 1, 1, 0, "tie", "B", "LEAD"),
        ("1", "2024-01-02", 2, 1, 0, None, None, " lead., Zinc,zinc ,, \t, Aqua, ZINC.."),
        ("2", "2024-01-01", 1, 1, 1, "none", "B", None),
        ("", "2024-01-01", 1, 1, 2, "left out", "B", "LEAD"),
        (None, "2024-01-01", 1, 1, 3, "left out", "B", "LEAD"),
        (" ", "2024-01-01", 1, 1, 4, "kept", "B", "aqua"),
    ]
    products = spark.createDataFrame([(b, datetime.datetime.fromisoformat(t), *rest) for b, t, *rest in rows], PRODUCT)
    names = spark.createDataFrame([("LEAD", 1), ("ZINC", 0)], "ingredient string, is_cmr int")
    found = sorted(tuple(r) for r in screen_fetched(products, names).collect())
    assert found == [
        (" ", "kept", "B", 1, 0, 0, 0, 0, []),
        ("1", None, None, 5, 3, 1, 1, 1, ["LEAD", "ZINC"]),
        ("2", "none", "B", 0, 0, 0, 0, 0, []),
    ]
    assert screen_fetched(products.limit(0), names).count() == 0


def plain_effect(rows):
    """Every CMR product compared with every other product of its type."""
    differences = {}
    for kind, price, rating, cmr in rows:
        others = [(abs(round(p * 100) - round(price * 100)), r) for k, p, r, c in rows if k == kind and not c]
        if cmr and others:
            near = [r for d, r in others if d == min(others)[0]]
            differences.setdefault(kind, []).append(rating - sum(near) / len(near))
    return differences


def test_rating_effect_equals_plain_comparison(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.randrange(100, 140) / 4, rng.randrange(10, 50) / 10, int(rng.random() < 0.4)) for _ in range(150)]
    rows += [("only cmr", 5.0, 3.0, 1), ("no cmr", 5.0, 3.0, 0)]
    odd = [("a", None, 3.0, 1), ("a", 2.0, None, 1), (None, 2.0, 3.0, 1)]
    products = spark.createDataFrame(rows + odd, "product_type string, price_usd double, rating double, has_cmr int")
    found = {r.product_type: r for r in cmr_rating_effect(products).collect()}
    expected = plain_effect(rows)
    expected["all"] = sum(expected.values(), [])
    assert set(found) == {"a", "b", "c", "only cmr", "no cmr", "all"}
    for kind, row in found.items():
        own = [r for r in rows if kind in (r[0], "all")]
        with_cmr, without = ([r[2] for r in own if r[3] == flag] for flag in (1, 0))
        assert (row.cmr_products, row.other_products, row.matched_products) == (len(with_cmr), len(without), len(expected.get(kind, [])))
        if with_cmr and without:
            assert row.raw_difference == pytest.approx(sum(with_cmr) / len(with_cmr) - sum(without) / len(without))
            assert row.matched_difference == pytest.approx(sum(expected[kind]) / len(expected[kind]))
        else:
            assert row.raw_difference is None and row.matched_difference is None
