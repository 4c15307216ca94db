"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into `max_bits + 1` segments laid out in a ring. If two
fingerprints differ in at most `max_bits` bits, then some segment starts a chain
in which the first l segments together differ in at most l * max_bits /
(max_bits + 1) bits, for every l: none in the first, one in the first two, and
so on. Candidates agree on the first segment and differ in at most one bit of the
second, found by an equality join on both segments with each single-bit change of
the second listed on one side. The longer chains prune them before the full
Hamming check. Only distinct fingerprints are joined, so exact copies, however
many, add no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import broadcast_small, text_key
from inciscreen.llm.components import connected_components
from inciscreen.settings import materialize, shuffled, spread

BITS = 64
SEED = 42
#: Fingerprints that one task expands to their join keys.
TASK_PRINTS = 100_000
#: Shingles hashed at a time; bounds the memory that one long text takes.
BLOCK = 1 << 17


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text as a signed 64-bit number. Letters A-Z are lower-cased,
    words are runs without ASCII white space, and every shingle counts as often as
    it occurs. A text with fewer words than `shingle` is one shingle; one without
    words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, grams, repeat(SEED))
    total, ones = 0, np.zeros(BITS, np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_key, fp) of every row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["doc_id", "text_key", "fp"])

    rows = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]).alias("text_key"), "text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fp long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    count = max_bits + 1
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits(fp: Column, segment: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(fp, segment[0]).bitwiseAND((1 << segment[1]) - 1)


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b), a < b, for all distinct values of `fp` that differ in one to
    `max_bits` bits."""
    distinct = materialize(prints.select("fp").distinct())
    # each fingerprint becomes some seventy rows below, so few of them fill a task
    distinct = distinct.repartition(max(prints.sparkSession.sparkContext.defaultParallelism, distinct.count() // TASK_PRINTS))
    ring = _segments(max_bits)
    count = len(ring)
    if max_bits < 1:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)

    def keyed(name: str, changed: bool) -> DataFrame:
        keys = []
        for start in range(count):
            second = ring[(start + 1) % count]
            changes = [0] + [1 << k for k in range(second[1])] * changed
            keys.append(F.array(*(F.struct(F.lit(start).alias("start"), _bits(F.col("fp"), ring[start]).alias("first"), _bits(F.col("fp"), second).bitwiseXOR(change).alias("second")) for change in changes)))
        return distinct.select(F.col("fp").alias(name), F.explode(F.concat(*keys)).alias("k")).select(name, "k.*")

    differs = F.col("a").bitwiseXOR(F.col("b"))
    near = F.bit_count(differs) <= max_bits
    for chain in range(3, count):
        masks = [sum(((1 << w) - 1) << at for at, w in (ring[(start + k) % count] for k in range(chain))) for start in range(count)]
        mask = F.element_at(F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks)), F.col("start") + 1)
        near = (F.bit_count(differs.bitwiseAND(mask)) <= chain * max_bits // count) & near
    pairs = keyed("a", False).join(shuffled(keyed("b", True)), ["start", "first", "second"]).where(F.col("a") < F.col("b")).where(near)
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most `max_bits`
    differing bits, directly or through others.

    Returns one row per row of `docs` (columns doc_id and text): doc_id,
    text_key, fingerprint (16 hex digits), component_id (smallest doc_id of the
    group), group (a number that only rows of the same group share). Null and empty texts have the fingerprint zero and are grouped like any
    other. Rows with a null doc_id belong to a group but never name one. Other
    columns are ignored; an empty table gives no rows."""
    prints = materialize(fingerprints(docs, shingle))
    groups = connected_components(links(prints, max_bits))
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(shuffled(groups), F.col("fp") == F.col("node"), "left")
    smallest = materialize(smallest.select("fp", "first_id", F.coalesce("component", "fp").alias("group")))
    named = smallest.groupBy("group").agg(F.min("first_id").alias("component_id"))
    names = materialize(smallest.join(shuffled(named), "group").select(F.col("fp").alias("print"), "component_id", "group"))
    # by broadcast where names are few, so that a fingerprint of very many copies needn't meet in one task
    out = prints.join(broadcast_small(names), F.col("fp") == F.col("print"))
    return out.select("doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group")
