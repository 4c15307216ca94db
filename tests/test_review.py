"""Alternatives and missed names on small made-up rows, against plain Python."""

import random

import pytest

from inciscreen.operators import missed_names


def slip(a, b):
    """Whether one letter added, dropped or replaced, or two neighbours swapped, turn a into b."""
    if len(a) == len(b):
        places = [i for i in range(len(a)) if a[i] != b[i]]
        letters = all(x[i].isalpha() for i in places for x in (a, b))
        swapped = len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]]
        return letters and (len(places) == 1 or swapped)
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[i].isalpha() and long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_slips_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    letters = "AAB C-1É"
    names = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(60)]
    texts = {"", *names[:10]}
    for name in names:
        for _ in range(12):
            i = rng.randrange(len(name))
            texts |= {name[:i] + name[i + 1 :], name[:i] + rng.choice(letters) + name[i:], name[:i] + rng.choice(letters) + name[i + 1 :], name[:i] + name[i : i + 2][::-1] + name[i + 2 :]}
    listed = spark.createDataFrame([(x, 1) for x in sorted(set(names))], "ingredient string, is_cmr int")
    found = missed_names.one_slip_apart(spark.createDataFrame([(t,) for t in [*texts, None]], "ingredient string"), listed)
    expected = {(t, x, 1) for t in texts - set(names) - {""} for x in names if len(x) >= 5 and slip(t, x)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_slips_are_counted_by_product(spark):
    rows = [("P1", "LEADD"), ("P1", "LEADD"), ("P2", "LEADD"), ("P2", "LEADS"), ("P3", None), ("P3", "ZINC")]
    listed = spark.createDataFrame([("LEADS", 1), ("ZINX", 0)], "ingredient string, is_cmr int")
    catalog = spark.createDataFrame(rows, "product_id string, ingredient string")
    found = missed_names.misspelt_restricted_names({"retail": (catalog, ["product_id"])}, listed)
    assert [tuple(r) for r in found.collect()] == [("retail", "LEADD", "LEADS", 1, 2, 1)]


def test_missed_names(spark):
    retail = [
        ("P1", "['Water, 1,2-Hexanediol, Benzophenone-3']", "Skincare", None),
        ("P2", "['Benzophenone 3.', 'Lead']", "Skincare", None),
        ("P3", "['Lead']", "Tools", None),
        ("P4", "['Le-ad (x)', 'lead']", "Makeup", None),
    ]
    retail = spark.createDataFrame(retail, "product_id string, ingredients string, primary_category string, secondary_category string")
    rows = spark.createDataFrame([("P1", "WATER", 0), ("P2", "LEAD", 1), ("P4", "LEAD", 1)], "product_id string, ingredient string, restricted_ingredient int")
    skincare = [("B", "a", "1,2-hexanediol,lead"), ("B", "b", "Visit the 1,2-hexanediol boutique"), ("B", "c", None), ("B", "d", "1,2-HEXANEDIOL, 1, 2-Hexanediol")]
    skincare = spark.createDataFrame(skincare, "Brand string, Name string, Ingredients string")
    skin_rows = spark.createDataFrame([("B", "a", "LEAD", 1)], "brand string, name string, ingredient string, restricted_ingredient int")
    names = spark.createDataFrame([("1,2-HEXANEDIOL", 0), ("BENZOPHENONE-3", 1), ("LEAD", 1), ("-", 0)], "ingredient string, is_cmr int")
    found = missed_names.missed_restricted_names({
        "retail": (missed_names.retail_listed_forms(retail), rows, ["product_id"]),
        "skincare": (missed_names.skincare_listed_forms(skincare), skin_rows, ["brand", "name"]),
    }, names)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("retail", "1,2-HEXANEDIOL", 0, 1, 1), ("retail", "BENZOPHENONE-3", 1, 2, 1), ("skincare", "1,2-HEXANEDIOL", 0, 2, 1)]
