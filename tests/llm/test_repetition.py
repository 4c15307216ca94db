"""Repeated lines, collocations and vector clusters against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from inciscreen.llm import centroids, line_dedup, phrases


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain_line_dedup(rows, least_documents, least_chars):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    rank = lambda doc: (doc is not None, doc or 0)
    gone = lambda doc, line: len(key(line)) >= least_chars and len(holders[key(line)]) >= least_documents and doc != max(holders[key(line)], key=rank)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if not gone(doc, line)]
        most = max([len(holders[key(line)]) for line in lines if gone(doc, line)], default=0)
        out.append((doc, "\n".join(left), len(lines), len(lines) - len(left), most))
    return sorted(out, key=repr)


def documents():
    rng = random.Random(4)
    common = [f"line number {k} that many é documents hold" for k in range(60)] + ["short one", "", "  "]
    rows = []
    for doc in range(120):
        lines = [rng.choice(common) if rng.random() < 0.6 else f"only here {doc} {k} and nowhere else" for k in range(rng.randint(0, 30))]
        lines = [f" \t{line.upper().replace('É', 'é')}\r" if rng.random() < 0.3 else line for line in lines]
        rows.append((doc, "\n".join(lines)))
    rows += [(None, common[0]), (None, common[1] + "\n" + common[1]), (7, common[2]), (7, common[2]), (500, None), (501, ""), (502, "\n".join([common[3]] * 5000)), (-3, " " * 25), (-4, " " * 25), (-5, " " * 25)]
    return rows


@pytest.mark.parametrize("pass_bytes", [1 << 26, 400])
def test_repeated_lines_equal_plain_python(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 9)
    rows = documents()
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, line int, high string")
    found = line_dedup.drop_repeated_lines(df, 3, 20, pass_bytes).collect()
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped, r.most_documents) for r in found], key=repr) == plain_line_dedup(rows, 3, 20)


def test_perfect_hash_is_minimal_and_rejects_other_lines():
    rng = np.random.default_rng(2)
    for count in (0, 1, 2, 5000):
        high, low = rng.integers(0, 1 << 64, (2, count), np.uint64)
        sizes, bits, order = line_dedup.build_shard(high, low)
        assert bits.sum() == count and sorted(order) == list(range(count))
        shard = type("Shard", (dict,), {"__getattr__": dict.__getitem__})(
            shard=0, sizes=sizes, bits=np.packbits(bits, bitorder="little").tobytes(), prints=low[order].tobytes(), counts=order.tobytes(), last=order.tobytes())
        index = line_dedup.LineIndex([shard], 1)
        assert (index.counts[index.find(high, low)] == np.arange(count)).all()
        assert (index.find(high, low ^ np.uint64(1)) == -1).all()


def test_no_lines(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_collocations(rows, max_words, least, share, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", key(f"x{text or ''}x")[1:-1]):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases_ = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in phrases_.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= share * found[p[i : i + k]]}
        kept = []
        for p, a in phrases_.items():
            if p not in covered:
                score, _, l, r = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("max_words,slice_words", [(3, 1 << 21), (2, 500), (5, 500)])
def test_collocations_equal_plain_python(spark, monkeypatch, max_words, slice_words):
    monkeypatch.setattr(phrases, "SLICE_WORDS", slice_words)
    rng = random.Random(8)
    words = ["The", "the", "of", "é", "Éa", "new", "york", "city", "x-y", " ", "'s"] + [f"w{k}" for k in range(20)]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(["new york city", "in new york", "out of the way"] if rng.random() < 0.2 else words) + rng.choice([" "] * 12 + ["\t ", ". ", ",", "\n", "\r\n", " ; "]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    rows += [("en", None), ("en", ""), ("fr", "one two"), (None, "a b " * 4000), rows[0], rows[0]]
    df = spark.createDataFrame([(i, lang, text, "z") for i, (lang, text) in enumerate(rows)], "id long, lang string, text string, word string")
    found = phrases.collocations(df, max_words, 10, 50, 40).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, max_words, 10, 50, 40)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def plain_clusters(rows, clusters, rounds):
    full = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    order = sorted(full, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in order[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        owned = defaultdict(list)
        for _, v in full:
            owned[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(owned[k]) for x in zip(*owned[k])] if owned[k] else c for k, c in enumerate(middle)]
    found = [(i, *nearest(v)[::-1]) for i, v in full]
    inertia = Counter()
    for _, k, d in found:
        inertia[k] += d
    return sorted((i, k, d, inertia[k], inertia.total(), middle[k]) for i, k, d in found)


@pytest.mark.parametrize("size,clusters", [(0.2, 16), (300.0, 5), (1.0, 400)])
def test_clusters_equal_plain_python(spark, size, clusters):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(250, 64)) * size).tolist())]
    rows += [(900 + k, rows[0][1]) for k in range(30)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [None] + [1.0] * 63), (1004, [float("nan")] * 64), (1005, [float("inf")] * 64), (1006, [0.0] * 64)]
    df = spark.createDataFrame([(i, v, "x", 5) for i, v in rows], "vec_id long, embedding array<double>, cluster string, planes int")
    found = centroids.cluster(df, clusters).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, clusters, 3)


def test_vectors_without_clusters(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster(empty).count() == 0
    twice = spark.createDataFrame([(None, [1.0] * 64), (None, [1.0] * 64)], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in centroids.cluster(twice).collect()] == [(None, 0, 0, 0, 0)] * 2
    with pytest.raises(ValueError):
        centroids.cluster(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>"))
