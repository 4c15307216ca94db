"""Plain-Python versions of the screening rules, row by row, used as the
expected side of the Spark tests on small inputs."""

from __future__ import annotations

import ast
import math
import re
from collections import defaultdict

KEEP = {"Fragrance", "Bath & Body", "Hair", "Makeup", "Skincare", "Men", "Mini Size", "Gifts"}
EXCLUDE = {"Brushes & Applicators", "Candles & Home Scents", "Beauty Supplements", "Tools"}


def _nan(x):
    return None if x is None or x == "nan" or (isinstance(x, float) and math.isnan(x)) else x


def _squeezed(text):
    return " ".join(text.split())


def _listed_names(row):
    """Names of an entry: the glossary's, split at each slash or semicolon, else
    the chemical name, split at semicolons only."""
    if row["glossary_names"] is not None:
        return [_squeezed(piece) for piece in row["glossary_names"].replace("/", ";").split(";")]
    if row["chemical_name"] is not None:
        return [piece.strip() for piece in row["chemical_name"].split(";")]
    return []


def _note(row):
    note = _nan(row["cmr"])
    for wrong, right in {"equael": "equal", "()": "", r"\n": " "}.items():
        note = note and note.replace(wrong, right)
    return None if note is None else _squeezed(note)


def clean_list(rows):
    """rows: dicts of substance_list. Returns [(ingredient, cmr, product_type)], the
    first entry of each name and scope in entry order."""
    first = {}
    for row in sorted(rows, key=lambda r: r["entry_no"]):
        scope = _squeezed(_nan(row["product_scope"]) or "")
        scopes = [part.strip().title() for part in re.split(r"\(\w\)|;", scope) if part.strip()]
        for name in _listed_names(row):
            for kind in scopes or [None]:
                if name.upper() != "MOVED OR DELETED":
                    first.setdefault((name.upper(), kind), _note(row))
    return [(name, note, kind) for (name, kind), note in first.items()]


def substance_sets(list_clean):
    sets = {}
    for ing, cmr, _ in list_clean:
        sets[ing] = max(sets.get(ing, 0), int(cmr is not None))
    return sets


def parse_list(text):
    try:
        v = ast.literal_eval(text)
    except Exception:
        return None
    if isinstance(v, list) and all(isinstance(x, str) for x in v):
        return v
    return None


def inci_letters(token):
    """Letters A-Z and single spaces of a token, read from left to right; a bracket
    that closes on the same line is skipped with what it holds."""
    text, kept, at = token.upper(), [], 0
    while at < len(text):
        close = text.find(")", at) if text[at] == "(" else -1
        if close > 0 and "\n" not in text[at:close]:
            at = close
        elif text[at].isspace():
            kept.append(" ")
        elif "A" <= text[at] <= "Z":
            kept.append(text[at])
        at += 1
    return _squeezed("".join(kept))


def retail_rows(rows, sets):
    out = []
    for r in rows:
        if r["ingredients"] is None or r["primary_category"] not in KEEP:
            continue
        if r["secondary_category"] in EXCLUDE:
            continue
        items = parse_list(r["ingredients"])
        if not items:
            continue
        tokens = [p for it in items for p in it.split(",")]
        for pos, tok in enumerate(tokens):
            ing = inci_letters(tok)
            out.append(dict(
                src_order=r["src_order"], position=pos, product_id=r["product_id"],
                product_name=r["product_name"], brand_name=r["brand_name"],
                product_type=r["primary_category"].strip().title(), ingredient=ing,
                price_usd=r["price_usd"], rating=r["rating"], reviews=r["reviews"],
                loves_count=r["loves_count"], restricted_ingredient=int(ing in sets),
                cmr=int(sets.get(ing, 0) == 1),
            ))
    return out


def skincare_rows(rows, sets):
    out = []
    for r in rows:
        text = r["Ingredients"] or ""
        if (r["Ingredients"] or "").startswith("Visit"):
            continue
        toks = [p.strip().upper() for p in text.split(",") if p.strip()] or [None]
        for pos, tok in enumerate(toks):
            if tok is not None:
                tok = re.sub(r"\.$", "", tok)
                if tok.startswith("VISIT"):
                    continue
            out.append(dict(
                src_order=r["src_order"], position=pos, brand=r["Brand"], name=r["Name"],
                product_type=r["Label"].strip().title() if r["Label"] is not None else None,
                ingredient=tok, price=r["Price"], rank=r["Rank"],
                restricted_ingredient=int(tok in sets) if tok is not None else 0,
                cmr=int(sets.get(tok, 0) == 1) if tok is not None else 0,
            ))
    return out


def _first(rows, col):
    for r in rows:
        if r[col] is not None:
            return r[col]
    return None


def _mean(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) / len(vals) if vals else None


def _pct(products):
    for key, col in (("restricted_pct", "restricted_ingredient_count"), ("cmr_pct", "cmr_count")):
        m = max((p[col] for p in products), default=0)
        for p in products:
            p[key] = p[col] / m * 100 if m else None
    return products


def retail_products(rows):
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["src_order"], r["position"])):
        groups[r["product_id"]].append(r)
    out = []
    for pid, g in groups.items():
        rc = sum(r["restricted_ingredient"] for r in g)
        cc = sum(r["cmr"] for r in g)
        out.append(dict(
            product_id=pid, product_name=_first(g, "product_name"), brand_name=_first(g, "brand_name"),
            product_type=_first(g, "product_type"), price_usd=_first(g, "price_usd"),
            rating=_mean(r["rating"] for r in g),
            reviews=sum(r["reviews"] for r in g if r["reviews"] is not None),
            loves_count=_first(g, "loves_count"), restricted_ingredient_count=rc, cmr_count=cc,
            has_restricted_ingredient=int(rc > 0), has_cmr=int(cc > 0),
            reviews_per_product=_first(g, "reviews"),
        ))
    return _pct(out)


def skincare_products(rows):
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["src_order"], r["position"])):
        if r["brand"] is None or r["name"] is None:
            continue
        groups[(r["brand"], r["name"])].append(r)
    out = []
    for (brand, name), g in groups.items():
        rc = sum(r["restricted_ingredient"] for r in g)
        cc = sum(r["cmr"] for r in g)
        out.append(dict(
            brand=brand, product_name=name, product_type=_first(g, "product_type"),
            price=_first(g, "price"), rating=_mean(r["rank"] for r in g),
            restricted_ingredient_count=rc, cmr_count=cc,
            has_restricted_ingredient=int(rc > 0), has_cmr=int(cc > 0),
        ))
    return _pct(out)
