"""Turn a table of documents into token ids for training.

Stages run in order; each gets all documents that the one before it kept, read back
from a table in the shared folder, so a lost executor costs one stage at most.
Every stage but the last returns the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inciscreen.llm import bpe, decontamination, language, secrets, simhash
from inciscreen.llm.common import broadcast_small, drop_rows
from inciscreen.settings import materialize, output_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without recognisable language."""
    found = language.identify(docs, docs["lang"], docs["source"], F.lit(None))
    return drop_rows(docs, found.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the
    smallest id, and of rows that share this id the one with the smallest text hash.
    A row without id is kept only if its group has no other."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = groups.groupBy("group").agg(F.min(order).alias("first"))
    extra = groups.join(broadcast_small(materialize(first)), "group").where("not (doc_id <=> first.doc_id and text_key = first.text_key)")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1").limit(1).count()
    kept = drop_rows(docs, extra)
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_rows(docs, decontamination.benchmark_overlaps(docs, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text by a mark."""
    found = secrets.find_secrets(docs)
    cleaned = {"text": secrets.redact(), "n_chars": F.length(secrets.redact()).cast("long")}
    changed = F.size("secrets") > 0
    return found.select(*(F.when(changed, cleaned[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in cleaned else F.col(f"row.`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    coded = bpe.encode_decode(docs)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_root(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
