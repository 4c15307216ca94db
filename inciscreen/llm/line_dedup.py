"""Drop lines that many documents repeat, by a sharded minimal perfect hash.

Lines are known by 128-bit hashes. Those that enough documents hold are dealt into
shards, and each shard gets a minimal perfect hash: at every level a line sets the
bit that it falls on, unless another line falls on it too and both go on to the
next level. A line's slot is the number of set bits before its own. The slots index
arrays with the line's fingerprint, the number of documents that hold it, and the
last of these. Documents look up their lines in these arrays, some twenty bytes for
each repeated line, so common lines never meet in one task as they do in a join.
If the arrays of all shards exceed `pass_bytes`, the lines are dealt by shard
first, and each part of them is looked up in its own shards only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import BROADCAST_ROWS, slices, text_key
from inciscreen.llm.tokens import FACTOR, mix
from inciscreen.settings import materialize, output_root, spread

#: Lines of a shard, on average.
SHARD_LINES = 1 << 16
#: Bytes of a line in the arrays: its fingerprint, count and last document, and its bits.
LINE_BYTES = 25
#: Size of the arrays that a worker holds at a time.
PASS_BYTES = 1 << 26
SPACE = " \t\n\v\f\r"


def line_keys(text: str, least_chars: int) -> tuple[list[int], list[bytes]]:
    """Numbers and 128-bit hashes of the lines that are long enough. Case (of A-Z)
    and white space at both ends don't matter."""
    numbers, hashes = [], []
    for number, line in enumerate(text.split("\n")):
        key = line.strip(SPACE)
        if len(key) >= least_chars:
            numbers.append(number)
            hashes.append(xxhash.xxh3_128_digest(key.encode().lower()))
    return numbers, hashes


def _place(high: np.ndarray, low: np.ndarray, level: int, size) -> np.ndarray:
    """Bit of a level of `size` bits that each line falls on."""
    return mix(mix(high + np.uint64(FACTOR * (level + 1) % (1 << 64))) ^ low) % size


def build_shard(high: np.ndarray, low: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(size of each level, bits of all levels, order of the lines by slot) of
    distinct hashes. Sizes are multiples of 64."""
    sizes, bits, places = [], [], np.zeros(len(high), np.int64)
    left, start = np.arange(len(high)), 0
    while len(left):
        size = 64 * (len(left) // 32 + 1)
        at = _place(high[left], low[left], len(sizes), np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        places[left[alone[at]]] = start + at[alone[at]]
        left, start = left[~alone[at]], start + size
    return sizes, np.concatenate([*bits, np.zeros(0, bool)]), np.argsort(places)


class LineIndex:
    """Arrays of several shards, one after the other. `shard_count`, a power of two,
    is the number of all shards."""

    def __init__(self, shards: list, shard_count: int):
        self.shard_count = shard_count
        levels = max((len(s.sizes) for s in shards), default=0)
        # levels that a shard lacks have no bits
        self.sizes = np.zeros((shard_count, levels), np.uint64)
        self.starts = np.zeros((shard_count, levels), np.uint64)
        start = 0
        for s in shards:
            self.sizes[s.shard, : len(s.sizes)] = s.sizes
            self.starts[s.shard, : len(s.sizes)] = start + np.cumsum([0, *s.sizes[:-1]])
            start += sum(s.sizes)
        joined = lambda name, kind: np.frombuffer(b"".join(bytes(s[name]) for s in shards), kind)
        self.bits = joined("bits", np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        self.prints, self.counts, self.last = joined("prints", np.uint64), joined("counts", np.int64), joined("last", np.int64)

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slot of each line, -1 for lines that aren't indexed."""
        slots = np.full(len(high), -1)
        left, shard = np.arange(len(high)), (high & np.uint64(self.shard_count - 1)).astype(np.int64)
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            at = self.starts[shard[left], level] + _place(high[left], low[left], level, self.sizes[shard[left], level])
            word, bit = self.bits[at >> np.uint64(6)], at & np.uint64(63)
            found = (word >> bit) & np.uint64(1) == 1
            under = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[found]] = (self.before[at >> np.uint64(6)] + under)[found]
            left = left[~found]
        known = slots >= 0
        slots[known] = np.where(self.prints[slots[known]] == low[known], slots[known], -1)
        return slots


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """(doc_id, text_key, line, high, low) of every line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            found = [line_keys(t or "", least_chars) for t in batch.column(2).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(numbers) for numbers, _ in found])
            hashes = np.frombuffer(b"".join(h for _, some in found for h in some), np.int64).reshape(-1, 2)
            numbers = pa.array([n for some, _ in found for n in some], pa.int32())
            owners = [batch.column(k).take(pa.array(rows)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*owners, numbers, pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], ["doc_id", "text_key", "line", "high", "low"])

    return spread(docs).mapInArrow(run, "doc_id long, text_key long, line int, high long, low long")


def _shard_row(table: pa.Table) -> pa.Table:
    high, low = (table[k].to_numpy().view(np.uint64) for k in ("high", "low"))
    sizes, bits, order = build_shard(high, low)
    last, counts = (table[k].to_numpy()[order] for k in ("last", "documents"))
    packed = [np.packbits(bits, bitorder="little"), low[order], counts, last]
    row = {"shard": [table["shard"][0].as_py()], "sizes": [sizes]} | {k: [v.tobytes()] for k, v in zip(("bits", "prints", "counts", "last"), packed)}
    return pa.Table.from_pydict(row, pa.schema([("shard", pa.int32()), ("sizes", pa.list_(pa.int64())), *((k, pa.binary()) for k in ("bits", "prints", "counts", "last"))]))


def _repeated(lines: DataFrame, index: LineIndex) -> DataFrame:
    """(doc_id, text_key, line, documents) of the indexed lines outside the last
    document that holds them."""
    shared = lines.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            slots = index.find(*(batch.column(k).to_numpy().view(np.uint64) for k in (3, 4)))
            owners = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            gone = np.flatnonzero((slots >= 0) & (index.last[slots] != owners)) if len(index.last) else np.zeros(0, np.int64)
            kept = [batch.column(k).take(pa.array(gone)) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(index.counts[slots[gone]], pa.int64())], ["doc_id", "text_key", "line", "documents"])

    return lines.mapInArrow(run, "doc_id long, text_key long, line int, documents long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        texts, sizes = [], []
        for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            lines, gone = (text or "").split("\n"), set(dropped or ())
            texts.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text or "")
            sizes.append((len(lines), len(gone)))
        counts = [pa.array([s[k] for s in sizes], pa.int64()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *counts, batch.column(3)], ["doc_id", "text", "n_lines", "n_dropped", "most_documents"])


def drop_repeated_lines(docs: DataFrame, least_documents: int = 3, least_chars: int = 20, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Drop each line of at least `least_chars` characters that at least
    `least_documents` documents hold from all but the one with the largest doc_id.

    Returns per row of `docs` (columns doc_id and text): doc_id, text (the lines left,
    joined by line feeds), n_lines (before), n_dropped and most_documents (how many
    documents hold the most common line dropped, 0 without any). Lines are equal if
    they differ only in the case of A-Z and in white space at both ends. A null or
    empty text is one empty line. Rows that share a doc_id are one document, and so
    are all rows without one, which counts as smaller than any id. Other columns are
    ignored; an empty table gives no rows. A text is held whole by one task."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]).alias("text_key"), "text")
    lines = materialize(_lines(rows, least_chars))
    # one row per line and document first, so that lines repeated within a document count once
    held = lines.groupBy("high", "low", "doc_id").agg(F.lit(1).alias("one")).groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    common = materialize(held.where(F.col("documents") >= least_documents))
    total = common.count()
    count = 1 << (total // SHARD_LINES).bit_length()
    passes = min(count, -(-total * LINE_BYTES // pass_bytes) or 1)
    shard = F.col("high").bitwiseAND(count - 1).cast("int")
    kinds = "shard int, sizes array<long>, bits binary, prints binary, counts binary, last binary"
    shards = materialize(common.withColumn("shard", shard).groupBy("shard").applyInArrow(_shard_row, kinds))
    part = F.pmod("shard", F.lit(passes))
    if passes > 1:
        folder = output_root(spark, "lines", uuid.uuid4().hex)
        dealt = lines.withColumn("shard", shard).withColumn("part", part)
        dealt.repartition(F.col("part"), F.pmod("text_key", F.lit(64))).write.partitionBy("part").parquet(folder)
        lines = spark.read.parquet(folder)
    found = []
    for number in range(passes):
        own = lines.where(F.col("part") == number) if "part" in lines.columns else lines
        index = LineIndex(shards.where(part == number).collect(), count)
        found.append(materialize(_repeated(own.select("doc_id", "text_key", "line", "high", "low"), index)))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    few = hits.count() <= BROADCAST_ROWS
    gone = hits.groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).agg(F.collect_set("line").alias("dropped"), F.max("documents").alias("most"))
    same = rows["doc_id"].eqNullSafe(gone["gone_id"]) & rows["text_key"].eqNullSafe(gone["gone_key"])
    joined = rows.join(F.broadcast(gone) if few else gone, same, "left")
    joined = joined.select("doc_id", "text", "dropped", F.coalesce("most", F.lit(0)).cast("long").alias("most"))
    return joined.mapInArrow(_cut, "doc_id long, text string, n_lines long, n_dropped long, most_documents long")
