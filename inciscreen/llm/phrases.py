"""Phrases whose words occur together more often than apart, from a weighted de
Bruijn graph.

Every word starts one gram of the longest length; past the end of a piece of text it
is filled up with end marks. Equal grams are the edges of a graph whose nodes are
the overlaps between them, weighted by how often they occur. A shorter phrase occurs
as often as edges leave its node, those that run into the end of a piece included, so
only the longest grams are counted in the corpus. Words too rare for any phrase end
a piece as well, which keeps many grams that occur once out of the graph. A node that
passes its whole flow on to one edge lies on a path without branches; it is compacted
into that edge, whose phrase says the same and more. Words are numbers until the end,
when the frequent ones get their names back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inciscreen.llm.common import broadcast_small, slices
from inciscreen.llm.tokens import mix, span_hashes
from inciscreen.settings import materialize, spread

#: Bytes that end a piece of text, and those between words.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\v\f\r"]] = True
GAPS = BREAKS.copy()
GAPS[[*b" \t"]] = True
UNKNOWN_LANGUAGE = "und"
#: Words whose grams are counted together before they are shuffled.
SLICE_WORDS = 1 << 19
#: Size of the filter for frequent words, a power of two. Rare words that pass it cost time only.
FILTER_BITS = 1 << 25
#: Edges of nodes that only hold words among the HOT_WORDS commonest are dealt to SALTS groups.
HOT_WORDS = 256
SALTS = 64
#: Parts of a language that are ranked on their own first.
RANK_PARTS = 64


class Words:
    """Numbered words of a slice of texts. A word's number depends on its language."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        # a line feed after each text keeps its last piece apart from the next text
        joined = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "", "\n").cast(pa.large_string())
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        self.data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        edges = np.flatnonzero(np.diff(GAPS[self.data].view(np.int8), prepend=1, append=1))
        self.starts, self.ends = edges[::2], edges[1::2]
        coded = pc.fill_null(languages, UNKNOWN_LANGUAGE).dictionary_encode()
        self.languages = coded.dictionary.to_pylist()
        self.language_ids = np.array([xxhash.xxh3_64_intdigest(x.encode()) | 1 for x in self.languages], np.uint64)
        text = np.searchsorted(offsets - offsets[0], self.starts, side="right") - 1
        self.language = coded.indices.to_numpy()[text]
        # zero is the end mark
        self.ids = np.maximum(mix(span_hashes(self.data, self.starts, self.ends) + self.language_ids[self.language]), 1)
        piece = np.concatenate([[0], np.cumsum(BREAKS[self.data])])[self.starts]
        self.last = np.diff(piece, append=-1) != 0


def count_grams(ids: np.ndarray, last: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct grams, one array per place, and how often each occurs. A word for
    which `last` is set ends its piece."""
    code = np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1
    base = int(code.max(initial=0)) + 1
    places, alive, key = [ids], np.ones(len(ids), bool), code
    for k in range(1, length):
        alive = alive & ~np.concatenate([last[k - 1 :], np.ones(k - 1, bool)])[: len(ids)]
        shifted = lambda x: np.where(alive, np.concatenate([x[k:], np.zeros(k, x.dtype)])[: len(ids)], x.dtype.type(0))
        places.append(shifted(ids))
        if int(key.max(initial=0)) >= (1 << 62) // base:
            key = np.unique(key, return_inverse=True)[1].astype(np.int64)
        key = key * base + shifted(code)
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return [p[first] for p in places], counts


def _texts(docs: DataFrame) -> DataFrame:
    return spread(docs.select("text", F.col("lang").cast("string").alias("lang")))


def frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """(id, lang, word, n) of the words that occur at least `least` times, and of
    the languages, which have no word and count all of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words = Words(batch.column(0), batch.column(1))
            ids, first, counts = np.unique(words.ids, return_index=True, return_counts=True)
            data = words.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            langs = [words.languages[k] for k in words.language[first].tolist()] + words.languages
            known = np.concatenate([ids, words.language_ids]).view(np.int64)
            totals = np.bincount(words.language, minlength=len(words.languages))
            columns = [pa.array(known), pa.array(langs, pa.string()), pa.array(texts + [None] * len(words.languages), pa.string()), pa.array(np.concatenate([counts, totals]))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])

    found = _texts(docs).mapInArrow(run, "id long, lang string, word string, n long")
    return found.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _filter(words: DataFrame) -> np.ndarray:
    """Bit map in which every frequent word sets the bit that its number falls on."""
    bit = F.col("id").bitwiseAND(FILTER_BITS - 1)
    masks = words.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("mask")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[masks["at"].to_numpy()] = masks["mask"].to_numpy()
    return bits.view(np.uint64)


def _edges(docs: DataFrame, length: int, hot: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Grams w1, w2, ... of each slice of texts with their counts n. Words without a
    bit in `frequent` end a piece. `salt` deals the edges of a node made up of `hot`
    words (sorted numbers) to several groups."""
    names = [f"w{k + 1}" for k in range(length)]
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def cut(words: Words) -> tuple[np.ndarray, np.ndarray]:
        bit = words.ids & np.uint64(FILTER_BITS - 1)
        kept = (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        last = words.last | ~np.append(kept[1:], False)
        return words.ids[kept], last[kept]

    def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        places, counts = count_grams(*map(np.concatenate, zip(*parts)), length)
        busy = np.logical_and.reduce([hot[np.searchsorted(hot, p).clip(max=len(hot) - 1)] == p for p in places[:-1]]) if len(hot) else np.zeros(len(counts), bool)
        salt = np.where(busy, places[-1] % np.uint64(SALTS) + np.uint64(1), np.uint64(0)).astype(np.int32)
        return pa.RecordBatch.from_arrays([*(pa.array(p.view(np.int64)) for p in places), pa.array(salt), pa.array(counts)], [*names, "salt", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in slices(batches, 0):
            words = Words(batch.column(0), batch.column(1))
            if parts and size + len(words.ids) > SLICE_WORDS:
                yield counted(parts)
                parts, size = [], 0
            parts.append(cut(words))
            size += len(words.ids)
        if parts:
            yield counted(parts)

    return _texts(docs).mapInArrow(run, ", ".join(f"{name} long" for name in names) + ", salt int, n long")


def phrase_counts(docs: DataFrame, words: DataFrame, length: int, least: int) -> DataFrame:
    """(words, n) of every phrase of up to `length` words that occurs at least `least`
    times, its words being numbers. `words` counts the frequent words."""
    names = [f"w{k + 1}" for k in range(length)]
    node, last = names[:-1], names[-1]
    hot = words.where("word is not null").orderBy(F.desc("n"), "id").limit(HOT_WORDS).collect()
    hot = np.sort(np.array([r.id for r in hot], np.int64).view(np.uint64))
    # all edges of a node meet in one partition, so its flow needs no shuffle of its own
    edges = _edges(docs, length, hot, _filter(words)).repartition(*node, "salt")
    flows = edges.select(*node, "salt", "n", F.explode(F.array(F.col(last), F.lit(None).cast("long"))).alias(last))
    flows = flows.groupBy(*node, "salt", last).agg(F.sum("n").alias("n"))
    # shorter phrases that start like the node; flows of salted nodes are parts of the whole
    start = lambda size: F.struct(*(F.col(name) if k < size else F.lit(0).cast("long").alias(name) for k, name in enumerate(names)))
    partial = (F.col("n") >= least) | (F.col("salt") > 0)
    starts = [F.when(F.col(names[size - 1]) != 0, start(size)) for size in range(1, length - 1)] + [F.when((F.col(node[-1]) != 0) & partial, start(length - 1))]
    shorter = F.when(F.col(last).isNull(), F.array(*starts)).when((F.col(last) != 0) & (F.col("n") >= least), F.array(start(length)))
    counts = flows.select(F.explode(shorter).alias("at"), "n").where("at is not null").select("at.*", "n")
    counts = counts.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counts.select(F.filter(F.array(*names), lambda w: w != 0).alias("words"), "n")


def _uncovered(counts: DataFrame, share: int) -> DataFrame:
    """Phrases of two or more words, without those that lie in a longer one which
    occurs at least `share` per cent as often; nodes of unbranched paths among them."""
    phrases = counts.where("size(words) > 1")
    parts = F.expr("""
      flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))""")
    covers = phrases.where("size(words) > 2").select(F.explode(parts).alias("part"), "n").groupBy("part").agg(F.max("n").alias("longer"))
    joined = phrases.join(covers, F.col("words") == F.col("part"), "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("n"))).select("words", "n")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of each phrase at the cut with the lowest score."""
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words")))
    for side, name in (("left", "l"), ("right", "r")):
        part = broadcast_small(counts.select(F.col("words").alias("part"), F.col("n").alias(name)))
        cuts = cuts.join(part, F.col(side) == F.col("part")).drop("part")
    # 38 digits hold the products of counts up to 10 ** 15
    score = F.expr("cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    cuts = cuts.withColumn("score", score)
    return cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("words", "a", "best.l", "best.r", "best.score")


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language with their rank. Parts of a language
    are cut to `top` first, so no task holds all phrases of a large one."""
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    some = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    return some.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `max_words` words in each language whose words keep
    together most.

    Texts (column text) are lower-cased (A-Z), split into pieces at `.,;:!?` and line
    ends, and these into words at spaces and tabs. A phrase must occur `least` times.
    Its score is a million times a * a / (l * r), rounded down, where a, l and r count
    the phrase and its two parts at the cut that gives the lowest score; of equal ones
    the first cut. Phrases inside a longer one that is at least `share` per cent as
    frequent are left out.

    Returns lang, rank (from 1, by score, a and phrase), phrase, a, l, r, n (all words
    of the language) and score. A null lang is `und`; null and empty texts have no
    words; repeated rows count each time; other columns are ignored. A table without
    frequent phrases gives no rows. Words are told apart by 64-bit hashes."""
    names = materialize(frequent_words(docs, least))
    counts = materialize(phrase_counts(docs, names, max_words, least))
    scored = _scored(_uncovered(counts, share), counts).select("*", F.posexplode("words").alias("at", "part"))
    words = broadcast_small(names.where("word is not null").select("id", F.col("lang").alias("language"), "word"))
    named = scored.join(words, F.col("part") == F.col("id")).groupBy("words", "a", "l", "r", "score").agg(
        F.min("language").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    named = named.select("lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "l", "r", "score")
    sizes = broadcast_small(names.where("word is null").select(F.col("lang").alias("language"), "n"))
    found = _first(named, top).join(sizes, F.col("lang") == F.col("language"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
