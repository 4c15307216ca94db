"""Clusters of embeddings around integer centroids, by bit planes and popcounts.

Components are scaled to integers. Bit b of all 64 components of a vector makes one
64-bit word, its plane b, and the top plane holds the signs. The dot product of two
vectors is the sum over pairs of planes of their weights times the number of bits
that both planes set, so distances are exact. Centroids, their sums and their
inertia are the only values that leave the tasks; their size depends on the number
of clusters alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.settings import materialize, spread

DIMENSIONS = 64
SCALE = 64
#: Planes whose squared distances still fit in 64 bits.
MOST_PLANES = 28


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes, lowest first, of rows of 64 integers in two's complement."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The integers that `to_planes` packed."""
    bits = np.unpackbits(packed[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("p,npd->nd", _weights(packed.shape[1]), bits.astype(np.int64))


def _weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of each row of `a` with each row of `b`, both as bit planes."""
    out = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(_weights(a.shape[1])):
        for j, right in enumerate(_weights(b.shape[1])):
            out += left * right * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return out


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector; of equally
    near ones the first. `centroids` holds integers."""
    own = np.zeros(len(packed), np.int64)
    for i, left in enumerate(_weights(packed.shape[1])):
        for j, right in enumerate(_weights(packed.shape[1])):
            own += left * right * np.bitwise_count(packed[:, i] & packed[:, j]).astype(np.int64)
    squares = own[:, None] + (centroids**2).sum(axis=1) - 2 * dot_products(packed, to_planes(centroids, packed.shape[1]))
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(best)), best]


def _over_vectors(vectors: DataFrame, planes: int, out: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `out` to each batch and its bit planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield out(batch, batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, planes))

    return vectors.mapInArrow(run, schema)


def _moved(vectors: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean."""

    def sums(batch: pa.RecordBatch, packed: np.ndarray) -> pa.RecordBatch:
        cluster, _ = nearest(packed, centroids)
        total = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        np.add.at(total, cluster, np.column_stack([from_planes(packed), np.ones(len(packed), np.int64)]))
        at = np.indices(total.shape).reshape(2, -1)
        return pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["cluster", "component", "total"])

    found = _over_vectors(vectors, planes, sums, "cluster long, component long, total long")
    # one row per centroid and component, whatever the number of vectors
    totals = {(r.cluster, r.component): int(r.total) for r in found.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()}
    moved = centroids.copy()
    for k in range(len(centroids)):
        if count := totals.get((k, DIMENSIONS), 0):
            moved[k] = [totals[k, d] // count for d in range(DIMENSIONS)]
    return moved


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Deal vectors (columns vec_id and embedding) to the nearest of `clusters`
    centroids after `rounds` rounds of moving these to the mean of their vectors.

    Each component x counts as the integer floor(64 * x). Vectors that don't have
    exactly 64 components, or hold null or non-finite ones, are left out. The first
    centroids are the vectors whose ids have the smallest SHA-256 of `seed:id`, of
    equal ones the smallest vector; a null id counts as empty text. With fewer vectors
    than `clusters`, each starts a cluster. A centroid without vectors stays.

    Returns per vector kept: vec_id, cluster (from 0), distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid (the integers of the cluster's centroid). Repeated rows are dealt alike
    and kept; other columns are ignored; an empty table gives no rows. Components
    beyond about two million raise an error, as their distances exceed 64 bits."""
    usable = (F.size("embedding") == DIMENSIONS) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    low, high = rows.agg(F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    planes = 1 + max((int(np.floor(SCALE * x)) ^ (-1 if x < 0 else 0)).bit_length() for x in (low or 0.0, high or 0.0))
    if planes > MOST_PLANES:
        raise ValueError(f"components between {low} and {high} are too large for exact 64-bit distances")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(SCALE * batch.column(1).flatten().to_numpy()).astype(np.int64).reshape(-1, DIMENSIONS)
            packed = to_planes(values, planes).view(np.int64).ravel()
            offsets = pa.array(np.arange(len(batch) + 1) * planes, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(packed))], ["vec_id", "planes"])

    packed = materialize(spread(rows).mapInArrow(pack, "vec_id long, planes array<long>"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = packed.orderBy(name, "planes").limit(clusters).collect()
    if not first:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], empty)
    centroids = from_planes(np.array([r.planes for r in first], np.int64).view(np.uint64))
    for _ in range(rounds):
        centroids = _moved(packed, planes, centroids)

    def assign(batch: pa.RecordBatch, own: np.ndarray) -> pa.RecordBatch:
        number, distance = nearest(own, centroids)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    dealt = materialize(_over_vectors(packed, planes, assign, "vec_id long, cluster int, distance long"))
    sums = {r.cluster: r.inertia for r in dealt.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = [(k, n, sum(sums.values()), centroids[k].tolist()) for k, n in sums.items()]
    clusters_found = vectors.sparkSession.createDataFrame(known, "number int, cluster_inertia long, inertia long, centroid array<long>")
    out = dealt.join(F.broadcast(clusters_found), F.col("cluster") == F.col("number"))
    return out.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
