"""Near-duplicate embeddings by exhaustive int8 tile products.

Distinct vectors are dealt into blocks, and every pair of blocks is one tile. A
task multiplies the tile's vectors quantised to int8, exactly, and knows for each
vector how far its quantised form is from the true one; this bounds the error of
each product. Pairs whose bound lies on one side of the threshold are decided; only
the rest are computed again in double precision. A tile reports link counts and a
spanning forest of its links, so dense groups never turn into lists of pairs. Work
grows with the square of the distinct vectors, memory with the block size only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.components import connected_components
from inciscreen.settings import materialize, spread

BLOCK_ROWS = 4096
#: Dimensions whose int8 products a float32 sum holds exactly (127 * 127 * 1024 < 2 ** 24).
EXACT_DIMENSIONS = 1024
#: Pairs computed again at a time.
PAIRS = 1 << 15


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scales, and how far each quantised vector
    is from the true one at most."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes.astype(np.int8), scale, error + 1e-12


class Quantised:
    """Vectors with their norms, int8 codes, scales and errors."""

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        self.parts = (vectors, norms, *quantise(vectors / norms[:, None]))

    def rows(self, some) -> tuple[np.ndarray, ...]:
        return tuple(part[some] for part in self.parts)


def linked(first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...], threshold: float) -> np.ndarray:
    """Which rows of two quantised sets have a cosine of at least `threshold`."""
    (a, na, qa, sa, ea), (b, nb, qb, sb, eb) = first, second
    near: np.ndarray | float = 0.0
    for k in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(k, k + EXACT_DIMENSIONS)
        product = qa[:, part].astype(np.float32) @ qb[:, part].astype(np.float32).T
        near = near + product.astype(np.float64) if k else product
    links = np.zeros((len(a), len(b)), bool)
    # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|; no pair under this product of codes can reach the threshold
    least = np.floor((threshold - ea - (1 + ea) * eb.max()) / (sa * sb.max()))
    rows, columns = np.nonzero(near >= least.astype(near.dtype)[:, None]) if (least > 0).all() else np.indices(links.shape).reshape(2, -1)
    for k in range(0, len(rows), PAIRS):
        i, j = rows[k : k + PAIRS], columns[k : k + PAIRS]
        value, bound = near[i, j] * sa[i] * sb[j], ea[i] + (1 + ea[i]) * eb[j]
        links[i, j] = value - bound >= threshold
        unsure = (value + bound >= threshold) & ~links[i, j]
        i, j = i[unsure], j[unsure]
        links[i, j] = np.einsum("ij,ij->i", a[i], b[j]) / (na[i] * nb[j]) >= threshold
    return links


def _forest(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep together what all of `links` do, at most one per row and column."""
    group, kept = np.arange(len(columns)), []
    for i in np.flatnonzero(links.any(axis=1)):
        found = np.unique(group[links[i]])
        kept += [(int(rows[i]), int(columns[g])) for g in found]
        if len(found) > 1:
            group[np.isin(group, found)] = found[0]
    return kept


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        copies = table["copies"].to_numpy()
        first = table["side"].to_numpy() == 0
        values = table["vector"].combine_chunks()
        vectors = values.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        alone = table["low"][0] == table["high"][0]
        other = first if alone else ~first
        coded = Quantised(vectors)
        others = coded.rows(other)
        out: list[tuple[int, int, int]] = []
        for start in range(0, int(first.sum()) if other.any() else 0, 512):
            some = np.flatnonzero(first)[start : start + 512]
            links = linked(coded.rows(some), others, threshold)
            if alone:
                links[np.arange(len(some)), start + np.arange(len(some))] = True
            out += [(i, i, n) for i, n in zip(ids[some].tolist(), (links @ copies[other]).tolist()) if n]
            if not alone:
                out += [(i, i, n) for i, n in zip(ids[other].tolist(), (copies[some] @ links).tolist()) if n]
            out += [(i, j, 0) for i, j in _forest(links, ids[some], ids[other]) if i != j]
        return pa.table({k: pa.array([row[n] for row in out], pa.int64()) for n, k in enumerate(("a", "b", "n"))})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link all vectors (columns vec_id and embedding) whose cosine is at least
    `threshold`, whatever their other columns say.

    Returns per row of `vectors`: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable by links) and kept (vec_id =
    component_id). Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and vectors of different length never link.
    Rows with repeated ids are compared like any others. A null vec_id never names a
    component, so one of such rows only has a null component_id. An empty table gives
    no rows."""
    rows = spread(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = materialize(rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # ids may be missing or shared by unlike vectors, so each distinct vector gets a number
    distinct = materialize(distinct.withColumn("id", F.monotonically_increasing_id()))
    blocks = max(1, -(-distinct.count() // block_rows))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    placed = distinct.withColumn("size", F.size("vector")).withColumn("own", own)
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "copies", "vector")
    found = materialize(tiles.groupBy("size", "low", "high").applyInArrow(_tile(threshold), "a long, b long, n long"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("a != b").select("a", "b"))
    known = distinct.join(counts, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("node"), "left")
    known = materialize(known.select(F.col("vector").alias("same"), "first_id", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("group")))
    names = known.groupBy(F.col("group").alias("named")).agg(F.min("first_id").alias("component_id"))
    known = known.join(names, F.col("group") == F.col("named")).select("same", "n_links", "component_id")
    out = rows.join(known, rows["vector"] == known["same"], "left")
    component = F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
