"""Rating effects of ingredients against one NumPy fit for each."""

import random

import numpy as np
import pytest

from inciscreen.operators.effects import ingredient_rating_effects


def test_effects_equal_separate_fits(spark):
    rng = random.Random(4)
    products, owned = [], {}
    for k in range(300):
        key, kind = f"p{k}", rng.choice("abc")
        owned[key] = {"EVERYWHERE", f"TYPE {kind}"} | {f"N{i}" for i in range(30) if rng.random() < 0.02 * (i + 1)}
        price = rng.choice([0.0, 5.0, 20.0, 80.0])
        products.append((key, kind, price, 3 + 0.1 * price**0.5 + 0.4 * ("N7" in owned[key]) + rng.gauss(0, 0.5)))
    odd = [("q1", "a", None, 3.0), ("q2", "a", -1.0, 3.0), ("q3", "b", 5.0, None)]
    rows = [(key, name, int(name == "N7")) for key, names in owned.items() for name in [*names, *names, ""]] + [(q[0], "N7", 1) for q in odd]
    found = ingredient_rating_effects(
        spark.createDataFrame(products + odd, "product_id string, product_type string, price_usd double, rating double"),
        spark.createDataFrame(rows, "product_id string, ingredient string, restricted_ingredient int")).collect()

    y = np.array([p[3] for p in products])
    controls = [np.log1p([p[2] for p in products]), *(np.array([p[1] == t for p in products], float) for t in "abc")]
    expected = {}
    for name in {n for names in owned.values() for n in names}:
        has = np.array([name in owned[p[0]] for p in products], float)
        design = np.column_stack([has, *controls])
        if has.sum() > 10 and np.linalg.matrix_rank(design) == 5:
            weights = np.linalg.lstsq(design, y, rcond=None)[0]
            variance = ((y - design @ weights) ** 2).sum() / (len(y) - 5)
            expected[name] = (int(has.sum()), weights[0], np.sqrt(variance * np.linalg.inv(design.T @ design)[0, 0]))
    assert {r.ingredient for r in found} == set(expected)
    for r in found:
        assert (r.products, r.effect, r.std_error) == pytest.approx(expected[r.ingredient], rel=1e-8)
        assert r.is_restricted == (r.ingredient == "N7")
    ordered = sorted(found, key=lambda r: r.p_value)
    for k, r in enumerate(ordered):
        assert r.adjusted_p == pytest.approx(min(1.0, *(len(ordered) * o.p_value / (j + 1) for j, o in enumerate(ordered) if j >= k)))
    assert ordered[0].p_value < 0.05
