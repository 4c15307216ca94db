import ast
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inciscreen.functions.numeric import mean_half_up, pct_half_up, round_half_even, t_two_sided_p
from inciscreen.functions.text import collapse_ws, normalize_inci, parse_list_literal, strip_ws, title_case


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("o")).first().o


def test_title_case_capitalises_after_any_non_letter(spark):
    assert _one(spark, title_case, "leave-on products") == "Leave-On Products"
    assert _one(spark, title_case, "it's 3b") == "It'S 3B"
    assert _one(spark, title_case, None) is None


def test_whitespace_includes_no_break_space_and_tab(spark):
    assert _one(spark, strip_ws, "\xa0\t a b \u3000") == "a b"
    assert _one(spark, collapse_ws, "a\xa0\t b") == "a b"


def test_list_literals(spark):
    # Made-up ingredient lists covering quoting, escapes and malformed text.
    cases = {
        "['Water (Aqua), Linalool', 'Linalool, Salicylic Acid.']": ["Water (Aqua), Linalool", "Linalool, Salicylic Acid."],
        "[\"it's\", 'a\\xa0b',]": ["it's", "a\xa0b"],
        "Water, Linalool": None,
        "[]": [],
        "('a', 'b')": None,
        "[1, 'a']": None,
        "['a', None]": None,
        "[,]": None,
        "['a',,]": None,
        r"['5\d', '\101\0602', 'a\\\\101', 'b\/c', '\a']": [r"5\d", "A02", r"a\\101", r"b\/c", "\a"],
        "['one\\\nline']": ["oneline"],
        "['a',\n 'b']": ["a", "b"],
        "['broken\nline']": None,
        r"['\xZZ']": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_list_literal, text) == expected, text


def test_inci_normaliser(spark):
    cases = {
        " Water (Aqua)": "WATER",
        "1,2-Hexanediol": "HEXANEDIOL",
        "Fragrance\xa0(Parfum).": "FRAGRANCE",
        "Ci 77491": "CI",
        "(x) (y) z": "Z",
        "a (b (c) d) e": "A D E",
        "open (end": "OPEN END",
        "two (li\nnes) x": "TWO LI NES X",
        "12 %": "",
    }
    assert {token: _one(spark, normalize_inci, token) for token in cases} == cases


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab ,'\"\\x()\t\xa0", max_size=6), max_size=4))
def test_list_literal_round_trip(spark, items):
    text = repr(items)
    expected = ast.literal_eval(text)
    assert _one(spark, parse_list_literal, text) == expected


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 80), (25, 31), (1, 3)], "a long, b long")
    got = df.select(pct_half_up(F.col("a"), F.col("b")).alias("p")).collect()
    assert [r.p for r in got] == [28.8, 80.6, 33.3]
    got = spark.createDataFrame([(693, 8), (1, 8), (5, 2)], "a long, b long").select(
        mean_half_up(F.col("a"), F.col("b")).alias("m")).collect()
    assert [r.m for r in got] == [86.63, 0.13, 2.5]


@pytest.mark.parametrize("x", [86.625, 1.015, 1.005, 0.285, 2.675, 1234.5649999, 0.125, 10.0])
def test_half_even_on_binary_value(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(round_half_even(F.col("x")).alias("r")).first().r
    assert got == round(x, 2)


def test_t_distribution_tail():
    # Known two-sided values of Student's t.
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803477074705, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0)
    assert math.isclose(t_two_sided_p(-2.10092204024096, 18), 0.05, rel_tol=1e-6)


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="abcXYZ éÉüÜ-'&(),.;0123\t\xa0", max_size=20))
def test_title_strip_collapse_match_python(spark, s):
    row = spark.createDataFrame([(s,)], "v string").select(
        title_case(F.col("v")).alias("t"), strip_ws(F.col("v")).alias("s"), collapse_ws(F.col("v")).alias("c")
    ).first()
    assert row.t == s.title()
    assert row.s == s.strip()
    assert row.c == re.sub(r"\s+", " ", s)


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="aZé (x)()\n\t\xa0,.-12", max_size=24))
def test_inci_normaliser_property(spark, s):
    once = _one(spark, normalize_inci, s)
    assert re.fullmatch(r"([A-Z]+( [A-Z]+)*)?", once)
    assert _one(spark, normalize_inci, once) == once
