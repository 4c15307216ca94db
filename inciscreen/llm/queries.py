"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inciscreen.llm import bpe, centroids, cotraining, decontamination, embedding_dedup, html_extract, language, licenses, line_dedup, phrases, secrets, simhash, url_filter


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.digests(bpe.encode_decode(_table(spark, data_dir, "documents")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and the places."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("text_key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    return secrets.secret_report(secrets.find_secrets(_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; its source takes the place of a host."""
    docs = _table(spark, data_dir, "documents")
    return language.identify(docs, docs["lang"], docs["source"], F.lit(None)).drop("text_key")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, from its text, the language that its markup declares, its
    host and the suffix of its address. The text models are fitted on the documents."""
    pages = _table(spark, data_dir, "pages")
    pages = pages.select(F.col("page_id").alias("doc_id"), "url", "html", language.markup_text(pages["html"]).alias("text"))
    clues = language.markup_language(F.col("html")), url_filter.url_host(F.col("url")), language.address_suffix(F.col("url"))
    return language.identify(pages, *clues, labelled=_table(spark, data_dir, "documents")).drop("text_key").withColumnRenamed("doc_id", "page_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).drop("text_key", "group")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address. A page is bad if it is labelled as of low
    quality or toxic; labels carry the number of the page they were given for."""
    labels = _table(spark, data_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_filter.judge(_table(spark, data_dir, "pages"), outcomes)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return html_extract.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of good quality of every document."""
    return cotraining.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distances and centroid digest of every embedding."""
    found = centroids.cluster(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases whose words keep together, per language of the documents."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the lines that it keeps."""
    found = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "most_documents")
