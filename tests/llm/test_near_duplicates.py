"""Embedding and SimHash near-duplicates against brute force."""

import random

import numpy as np
import pytest
import xxhash

from inciscreen.llm import components, embedding_dedup, simhash


def groups_by_search(nodes, linked):
    """Smallest node reachable from each node."""
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in out:
                out[node] = start
                stack += [n for n in nodes if n not in out and linked(node, n)]
    return out


def test_components_of_chains_stars_and_cycles(spark):
    pairs = [(i + 1, i) for i in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(1, 2), (2, 3), (3, 1), (5, 5), (None, 4)]
    links = spark.createDataFrame(pairs, "x long, y long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}, 1: 1, 2: 1, 3: 1}
    assert components.connected_components(links.limit(0)).count() == 0


def vectors():
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=24)
        rows += [(centre + rng.normal(size=24) * spread).tolist() for spread in rng.uniform(0.1, 0.6, 12)]
    rows += [rows[3]] * 40 + [[2 * x for x in rows[3]]]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    return rows + odd


@pytest.mark.parametrize("block_rows", [20, 4096])
def test_embedding_links_equal_brute_force(spark, block_rows):
    rows = list(enumerate(vectors()))
    df = spark.createDataFrame([(i, v, i, "x") for i, v in rows], "vec_id long, embedding array<double>, id long, vector string")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(df, 0.9, block_rows).collect()}
    full = {i: np.array(v) for i, v in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda a, b: a in full and b in full and full[a] @ full[b] / np.linalg.norm(full[a]) / np.linalg.norm(full[b]) >= 0.9
    ids = [i for i, _ in rows]
    expected = groups_by_search(ids, near)
    assert len(found) == len(rows)
    for i in ids:
        assert found[i].component_id == expected[i]
        assert found[i].n_links == sum(near(i, j) for j in ids if j != i)
        assert found[i].kept == (expected[i] == i)


def test_vectors_with_missing_and_shared_ids(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (None, [0.0, 2.0]), (None, [-1.0, 0.0]), (None, None), (3, [1.0, 0.1])]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 1, 3, False), (3, 1, 3, True), (5, 1, 5, True), (None, 1, 5, False), (None, 0, None, True), (None, 0, None, True)], key=str)


def test_quantisation_bound_holds():
    rng = np.random.default_rng(1)
    unit = rng.normal(size=(200, 70))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    codes, scale, error = embedding_dedup.quantise(unit)
    near = codes.astype(float) * scale[:, None]
    bound = error[:, None] + (1 + error[:, None]) * error
    assert (np.abs(near @ near.T - unit @ unit.T) <= bound).all()


def test_no_embeddings(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}É" for k in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=400)
        for edits in (0, 0, 1, 1, 2, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "One two", "one TWO", "a\u00a0b c d e", "x " * 5000]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fp long")
    found = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    expected = groups_by_search(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(texts) - 40


@pytest.mark.parametrize("max_bits", [1, 4, 6])
def test_pigeonring_finds_every_link(spark, max_bits):
    rng = random.Random(max_bits)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits + 2))) for _ in range(8)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {(min(a, b), max(a, b)) for a in signed for b in signed if 1 <= ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    assert {(r.a, r.b) for r in simhash.links(df, max_bits).collect()} == expected


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_null_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "solo text")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(df).collect()), key=str)
    assert found == [(0, 4), (0, None), (4, 4), (4, 4)]


def test_unfolded_fingerprints_are_not_broadcast(spark):
    prints = spark.range(50).selectExpr("id as fp")
    plan = simhash.links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_join_their_minima_by_shuffle(spark):
    links = spark.range(50).selectExpr("id + 1 as a", "id as b")
    plan = components._hang(links, larger=True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
