"""Extraction jobs: flatten landed search responses and encyclopedia pages,
snapshot every raw source under the run stamp, and read published product
tables back.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..settings import output_root, run_stamp
from ..operators.fetched import screen_fetched
from ..sources import api, glossary, sinks
from ..sources.tables import read_table
from ..streaming import api_stream
from .screening import screen_and_publish, substance_set

log = logging.getLogger(__name__)


def api_products(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Products of the landed search responses; written as a table and
    snapshotted under the run stamp unless empty."""
    out = sinks.write_table(
        api.api_products(read_table(spark, data_dir, "api_responses")),
        output_root(spark, "api_products", "products"),
    )
    sinks.snapshot(out, output_root(spark, "snapshots"), stamp or run_stamp(), "api_products")
    return out


def api_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.api_scan_report(read_table(spark, data_dir, "api_responses"))


def screen_fetched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched products screened against the list, one row per barcode; written as
    a table."""
    products = api.api_products(read_table(spark, data_dir, "api_responses"), "fetched_at")
    screened = screen_fetched(products, substance_set(spark, data_dir))
    return sinks.write_table(screened, output_root(spark, "screen_fetched_products", "products"))


def glossary_links(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Ingredient links of the pages; written as a table and snapshotted
    under the run stamp unless empty."""
    out = sinks.write_table(
        glossary.glossary_links(read_table(spark, data_dir, "glossary_pages")),
        output_root(spark, "glossary_links", "links"),
    )
    sinks.snapshot(out, output_root(spark, "snapshots"), stamp or run_stamp(), "glossary_links")
    return out


# The sources of one extraction run, in the order they are visited.
SOURCES = ("substance_list", "retail_catalog", "skincare_catalog", "api_products", "glossary_links")


def _source_frame(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "api_products":
        return api.api_products(read_table(spark, data_dir, "api_responses"))
    if name == "glossary_links":
        return glossary.glossary_links(read_table(spark, data_dir, "glossary_pages"))
    return read_table(spark, data_dir, name)


def ingest_sources(spark: SparkSession, data_dir: str, stamp: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Extract every source once: snapshot each non-empty one under
    `<out_dir>/<stamp>/<source>` and report its rows and status. A source that
    fails counts 0 rows and does not stop the others."""
    stamp = stamp or run_stamp()
    out_dir = out_dir or output_root(spark, "snapshots")
    report = []
    for name in SOURCES:
        try:
            df = _source_frame(spark, data_dir, name)
            rows = df.count()
            if rows > 0:
                df.write.mode("overwrite").parquet(os.path.join(out_dir, stamp, name))
        except Exception as exc:  # a broken source must not stop the run
            log.warning("source %s failed: %s", name, exc)
            rows = 0
        log.info("source %s: %d rows", name, rows)
        report.append((name, rows, "ok" if rows > 0 else "empty"))
    return spark.createDataFrame(report, "source string, rows bigint, status string")


def read_products_table(spark: SparkSession, data_dir: str, table: str = "retail", url: str | None = None,
                        properties: dict | None = None) -> DataFrame:
    """Read a published product table back, ordered by its key.

    With a JDBC `url`, the table is read from that database (parallel range
    reads are set through `properties`: partitionColumn, lowerBound,
    upperBound, numPartitions); otherwise the screening run publishes the
    Parquet tables in the shared folder from `data_dir` and the table is read
    back from there.
    """
    key = ["product_id"] if table == "retail" else ["brand", "product_name"]
    name = f"{table}_products"
    if url:
        props = dict(properties or {})
        df = spark.read.jdbc(url, name, properties=props)
    else:
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        root = output_root(spark, "read_products_table", tag)
        published = {c: os.path.join(root, "published", f"{c}_products") for c in ("retail", "skincare")}
        screen_and_publish(spark, data_dir, out_dir=os.path.join(root, "run"), published=published)
        df = spark.read.parquet(published[table])
    return df.orderBy(*[F.col(k).asc() for k in key])


def api_products_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the response stream over everything landed and return the current
    product table. Progress is kept under `state_dir`, so a rerun resumes
    instead of repeating rows."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    state_dir = state_dir or output_root(spark, "api_products_stream", __version__, tag)
    source = os.path.join(data_dir, "api_responses[.]parquet")
    api_stream.run_api_products_stream(spark, source, state_dir)
    return api_stream.current_products(spark, state_dir)
