"""Language of documents, from the text and from what surrounds it.

Bayes' rule joins four kinds of evidence: how likely the text's letter trigrams
are in each language, the language that the markup declares, the suffix of the
address, and which languages its host publishes. What a declaration or a suffix is
worth, and the host priors, are counted over all documents by grouped aggregation;
a host's counts are smoothed by those of all hosts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import slices, text_key
from inciscreen.llm.tokens import runs
from inciscreen.settings import materialize, spread

#: Labelled documents per language that the trigram model is fitted on.
SAMPLE_PER_LANGUAGE = 300
#: A language with fewer labelled documents gets no model, whatever the size of the table.
LEAST_LABELLED = 10
#: Count given to trigrams that the largest language's sample lacks.
UNSEEN = 0.1
TABLE = 1 << 16
#: Trigrams overlap and texts repeat themselves: no text counts as more evidence than this many trigrams.
MOST_TRIGRAMS = 100.0
#: Documents' worth of the wider prior that a narrower one starts from.
PRIOR_WEIGHT = 20.0
#: A document is rejected below this probability, or if its trigrams are on average this much less likely than the model's own texts' (in nats).
LEAST_PROBABILITY = 0.5
LEAST_FIT = 4.5
#: Bytes outside words count as one space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(table row of each trigram, number of trigrams before each text and after the
    last) of lower-case texts without nulls. Runs of spaces and marks count as one."""
    joined = pc.binary_join_element_wise(" ", texts, " ", "").cast(pa.large_string())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = _FOLD[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    kept = data != 32
    kept[1:] |= data[:-1] != 32
    kept[offsets[:-1]] = True
    kept = np.flatnonzero(kept)
    data = data[kept].astype(np.uint32)
    first = np.searchsorted(kept, offsets)
    counts = np.maximum(np.diff(first) - 2, 0)
    at = runs(first[:-1], counts)
    codes = data[at] * np.uint32(0x9E3779B1) + data[at + 1] * np.uint32(0x85EBCA6B) + data[at + 2] * np.uint32(0xC2B2AE35)
    return (codes ^ (codes >> np.uint32(15))) % np.uint32(TABLE), np.concatenate([[0], np.cumsum(counts)])


def _lowered(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(*columns, F.lower(F.coalesce(docs["text"], F.lit(""))).alias("text"))


def language_code(declared: Column) -> Column:
    """Lower-case main code of a declared language, such as `pt` for `pt-BR`; null if the
    value isn't made like a code."""
    found = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?:[-_][A-Za-z0-9_-]*)?\s*$", 1))
    return F.when(found != "", found)


def train(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray, float]:
    """Fit trigram models on up to `sample` documents of each language in `lang` that has
    at least LEAST_LABELLED, however large the others are. Misspelt codes are too rare
    for that; texts without trigrams give no model either.

    Returns the languages, their log-probabilities (languages x table rows), and
    how likely a trigram of the sample is on average under its own language.
    The sample is picked by hash and its texts are read whole; only counts, at most
    one per language and table row, come to the driver."""
    labelled = labelled.select("doc_id", "text", language_code(labelled["lang"]).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().where(F.col("count") >= LEAST_LABELLED).collect()}
    if not sizes:
        return [], np.zeros((0, TABLE), np.float32), 0.0
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n)))), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            langs = batch.column(0).dictionary_encode()
            rows, ends = _trigrams(batch.column(1))
            own = np.repeat(langs.indices.to_numpy(), np.diff(ends))
            keys, n = np.unique(own.astype(np.int64) * TABLE + rows, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys // TABLE)), pa.array(keys % TABLE), pa.array(n)], ["lang", "row", "n"])

    found = _lowered(chosen, "lang").mapInArrow(count, "lang string, row long, n long").groupBy("lang", "row").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(found["lang"]))
    if not languages:
        return [], np.zeros((0, TABLE), np.float32), 0.0
    table = np.zeros((len(languages), TABLE))
    np.add.at(table, (np.searchsorted(languages, found["lang"].to_numpy(str)), found["row"].to_numpy()), found["n"].to_numpy())
    # unseen trigrams are equally unlikely in all languages, or any odd text would fit the one with the smallest sample
    sums = table.sum(1, keepdims=True)
    smooth = table + UNSEEN * sums / sums.max()
    logs = np.log(smooth / smooth.sum(1, keepdims=True))
    return languages, logs.astype(np.float32), float((table * logs).sum() / max(1.0, table.sum()))


def text_evidence(docs: DataFrame, logs: np.ndarray, *columns: Column) -> DataFrame:
    """`columns` of every document, with fits (log-likelihood per trigram in each
    language) and trigrams (their number)."""
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs))
    rows = spread(_lowered(docs, *columns))
    names = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(names)):
            codes, ends = _trigrams(batch.column(len(names)))
            count = np.diff(ends)
            fits = np.zeros((len(batch), len(shared.value)))
            for k, table in enumerate(shared.value):
                sums = np.concatenate([[0.0], np.cumsum(table[codes], dtype=np.float64)])
                fits[:, k] = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(count, 1)
            offsets = pa.array(np.arange(len(batch) + 1) * fits.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(fits.ravel())), pa.array(count)], [*names, "fits", "trigrams"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, fits array<double>, trigrams long")


def _log_shares(rows: DataFrame, key: str, languages: list[str], given_language: bool) -> DataFrame:
    """One row per value of `key` with an array over the languages: how likely the
    value is in each language, or each language at the value; both smoothed by the
    shares over all documents."""
    counts = rows.groupBy(F.col(key).alias("value")).agg(F.count("*").alias("n"), *(F.count_if(F.col("guess") == k).alias(f"n{k}") for k in range(len(languages))))
    counts = materialize(counts)
    totals = counts.agg(F.sum("n"), *(F.sum(f"n{k}") for k in range(len(languages)))).first()
    everything, parts = totals[0] or 1, [t or 0 for t in totals[1:]]
    smoothed = []
    for k, part in enumerate(parts):
        if given_language:
            smoothed.append((F.col(f"n{k}") + PRIOR_WEIGHT * F.col("n") / everything) / (part + PRIOR_WEIGHT))
        else:
            smoothed.append((F.col(f"n{k}") + PRIOR_WEIGHT * (part + 1) / (everything + len(parts))) / (F.col("n") + PRIOR_WEIGHT))
    return counts.select("value", F.array(*(F.log(s) for s in smoothed)).alias(f"{key}_logs"))


def identify(docs: DataFrame, declared: Column, host: Column, suffix: Column, labelled: DataFrame | None = None) -> DataFrame:
    """Language of each row of `docs` (columns doc_id and text).

    `declared`, `host` and `suffix` are columns of `docs`; a null is no evidence.
    `labelled` has the columns doc_id, text and lang to fit the text model on;
    by default the documents with their declared languages.

    Returns per row doc_id, text_key, language, probability, and kept: false for
    texts without letters (language `und`), texts unlike every known language and
    those whose best language stays below one half. Null and empty texts are
    rejected; repeated rows are judged alike; ties go to the first language by name.
    Without any labelled document all rows are `und`."""
    if labelled is None:
        labelled = docs.select("doc_id", "text", declared.alias("lang"))
    languages, logs, usual = train(labelled)
    clues = {"declared": declared, "host": host, "suffix": suffix}
    rows = text_evidence(docs, logs, F.col("doc_id"), text_key(docs["text"]).alias("text_key"), *(c.cast("string").alias(k) for k, c in clues.items()))
    if not languages:
        return rows.select("doc_id", "text_key", F.lit("und").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    best = F.array_max("fits")
    clear = (F.col("trigrams") > 0) & (best >= usual - LEAST_FIT)
    rows = materialize(rows.withColumn("guess", F.when(clear, F.array_position("fits", best) - 1)))
    score = F.transform("fits", lambda f: f * F.least(F.col("trigrams").cast("double"), F.lit(MOST_TRIGRAMS)))
    for clue in clues:
        shares = materialize(_log_shares(rows.where(F.col(clue).isNotNull()), clue, languages, given_language=clue != "host"))
        rows = rows.join(shares, F.col(clue) == F.col("value"), "left").drop("value")
        score = F.zip_with(score, F.coalesce(F.col(f"{clue}_logs"), F.array_repeat(F.lit(0.0), len(languages))), lambda a, b: a + b)
    rows = rows.withColumn("score", score).withColumn("top", F.array_max("score"))
    probability = 1 / F.aggregate("score", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("top")))
    name = F.element_at(F.array(*map(F.lit, languages)), F.array_position("score", F.col("top")).cast("int"))
    known = F.col("guess").isNotNull()
    return rows.select(
        "doc_id", "text_key",
        F.when(known, name).otherwise("und").alias("language"),
        F.when(known, probability).otherwise(0.0).alias("probability"),
        (known & (probability >= LEAST_PROBABILITY)).alias("kept"),
    )


def markup_language(html: Column) -> Column:
    """Language that a page's markup declares, without its region; null if none."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    return F.when(found != "", found)


def address_suffix(url: Column) -> Column:
    """Last label of the address's host, such as `fr`; null if it has none."""
    found = F.lower(F.regexp_extract(url, r"://[^/?#]*\.([A-Za-z]+)(?=[:/?#]|$)", 1))
    return F.when(found != "", found)


def markup_text(html: Column) -> Column:
    """A page's text for telling its language: scripts, styles, comments, tags and
    character references become spaces."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w{1,32};", " ")
