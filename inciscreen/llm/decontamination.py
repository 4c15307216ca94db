"""Find benchmark passages in documents, also with words replaced.

Spaced seeds are fixed masks over word positions; a masked-out position may hold
any word. Hashes of the masked words of the benchmark are joined with those of the
documents. Each hit lines a document up with a benchmark item, and the words
around it are compared one by one: of the stretches in which at least four fifths
of the words agree, the one with the most such words counts if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import slices, text_key
from inciscreen.llm.tokens import mix, word_hashes
from inciscreen.settings import spread

#: 1 marks a word that must agree. One replaced word in any ten leaves a hit.
MASKS = ("11111", "1101011", "10110011")
MIN_WORDS = 12
SIMILARITY = 0.8
#: Benchmark items sent to the executors at a time, and the words they may hold.
SLICE_ITEMS = 20_000
SLICE_WORDS = 4_000_000
_FILTER_BITS = 20


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked words from each position on."""
    count = len(words) - len(mask) + 1
    total = np.full(max(count, 0), len(mask), np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1" and count > 0:
            total = total * np.uint64(0x100000001B3) + words[at : at + count]
    return mix(total)


class Passages:
    """Seeds of a slice of benchmark items, sorted for lookup."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        self.words, self.ends = word_hashes(pa.array(texts, pa.string()))
        lengths = np.diff(self.ends)
        # items shorter than the longest mask are looked up whole
        shortest = max(map(len, MASKS))
        self.masks = [*MASKS, *("1" * n for n in np.unique(lengths[(lengths > 0) & (lengths < shortest)]) if "1" * int(n) not in MASKS)]
        self.tables = []
        for mask in self.masks:
            seeds = _seeds(self.words, mask)
            at = np.arange(len(seeds))
            item = np.searchsorted(self.ends, at, side="right") - 1
            inside = at + len(mask) <= self.ends[item + 1]
            order = np.argsort(seeds[inside], kind="stable")
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[seeds[inside] >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables.append((mask, seeds[inside][order], at[inside][order], item[inside][order], bits))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, word position in the texts at which the item would begin)."""
        found = []
        for mask, seeds, at, item, bits in self.tables:
            own = _seeds(words, mask)
            maybe = np.flatnonzero(bits[own >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(seeds, own[maybe]), np.searchsorted(seeds, own[maybe], side="right")
            count = high - low
            places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(np.stack([item[places], np.repeat(maybe, count) - (at[places] - self.ends[item[places]])], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """(start, end, words that agree) of the stretch with the most words that agree,
    among all whose similarity reaches the limit; it begins and ends with such words."""
    agree = np.concatenate([[0], np.cumsum(same)])
    # a stretch reaches the limit if the sum at its end is not below that at its start
    sums = np.round(100 * (agree - SIMILARITY * np.arange(len(agree)))).astype(np.int64)
    lowest = np.minimum.accumulate(sums)
    starts = np.searchsorted(-lowest, -sums)
    end = int(np.argmax(agree - agree[starts]))
    start = int(starts[end])
    inside = np.flatnonzero(same[start:end])
    if not len(inside):
        return 0, 0, 0
    return start + int(inside[0]), start + int(inside[-1]) + 1, len(inside)


def _matches(texts: pa.Array, passages: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, words that agree) of each overlap."""
    words, ends = word_hashes(texts)
    for item, begin in passages.hits(words).tolist():
        own = passages.words[passages.ends[item] : passages.ends[item + 1]]
        text = int(np.searchsorted(ends, max(begin, 0), side="right")) - 1
        # an item may begin before its text does; the hit then lies in a later text
        for text in range(text, len(ends) - 1):
            low, high = max(begin, int(ends[text])), min(begin + len(own), int(ends[text + 1]))
            if begin + len(own) <= ends[text]:
                break
            if high <= low:
                continue
            start, end, agree = _best_stretch(words[low:high] == own[low - begin : high - begin])
            if agree >= min(MIN_WORDS, len(own)):
                yield text, item, low + start - int(ends[text]), end - start, agree


SCHEMA = "doc_id long, text_key long, item_id long, first_word long, n_words long, n_equal long"


def _scan(docs: DataFrame, passages: Passages) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            best: dict[tuple[int, int], tuple] = {}
            for text, item, *found in _matches(batch.column(2), passages):
                if found[2] > best.get((text, item), (0, 0, 0))[2]:
                    best[text, item] = tuple(found)
            at = pa.array([text for text, _ in best], pa.int64())
            items = pa.array([passages.ids[item] for _, item in best], pa.int64())
            found = [pa.array([f[k] for f in best.values()], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), items, *found], SCHEMA.replace(" long", "").split(", "))

    return docs.mapInArrow(run, SCHEMA)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents (doc_id, text) with benchmark items (item_id, text).

    Returns the best overlap of each document row and item: doc_id, text_key,
    item_id, first_word and n_words (where it lies in the document, in words),
    n_equal (words that agree) and similarity. An overlap has at least twelve equal
    words, or all words of a shorter item, and a similarity of 0.8 or more. Case and
    punctuation don't count. Null, empty and wordless texts overlap with nothing;
    repeated rows are reported alike; other columns are ignored.

    Items go to the executors in slices of bounded size, one scan of the documents
    for each, so a benchmark of any size is covered in full."""
    text = lambda df: F.lower(F.coalesce(df["text"], F.lit(""))).alias("text")
    rows = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs["text"]).alias("text_key"), text(docs)))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text(benchmark)).distinct()
    out = None
    size = items.agg(F.count("*"), F.sum(F.length("text"))).first()
    # a word takes two characters at least, with the space that follows it
    parts = max(1, -(-size[0] // SLICE_ITEMS), -(-(size[1] or 0) // (2 * SLICE_WORDS)))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _scan(rows, Passages([r[0] for r in chosen], [r[1] for r in chosen]))
        out = found if out is None else out.union(found)
    return out.withColumn("similarity", F.col("n_equal") / F.col("n_words"))
