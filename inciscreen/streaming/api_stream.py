"""Keep the flattened product table current while search responses land.

Responses are read as a stream, parsed, and grouped by scan. The state of a scan holds
the standing response of each of its pages and the pages that end it. A response
changes only its own page, unless it moves the page at which the scan stops: then the
pages between the old and the new stop appear or disappear. So a batch costs as much as
the pages it changes, however many have landed before, and late responses are admitted
at any time.

Each batch writes the pages that it changed, a hidden page without products, and the
newest version of a page stands. Every `FOLD_EVERY` batches all pages are folded into
one table. Folders of old batches and folds are written over in turn, so the number of
files stays bounded. A fold never replaces the one before it, and changes are kept for
two folds: whatever stops half-way, the rest still holds every page's newest version.

Restarts: the stream's checkpoint holds the state and the batches that were committed. A
batch that was running when the job stopped is repeated with the same number, rows and
state, and writes over its own folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..settings import session_setting
from ..sources import api
from ..sources.schemas import API_RESPONSES

CHANGES = "changes"
FOLDED = "folded"
CHECKPOINT = "_checkpoint"
#: Batches after which the changed pages are folded into one table.
FOLD_EVERY = 32

_CHANGED_PAGE = f"scan_id bigint, page int, products {api.PRODUCTS_TYPE}"
_KNOWN_PAGE = f"fetched bigint, response_id bigint, products {api.PRODUCTS_TYPE}"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ScanPages(StatefulProcessor):
    """Pages of one scan; gives those whose products appear, change or disappear."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._pages = handle.getMapState("pages", "page int", _KNOWN_PAGE)
        self._stops = handle.getMapState("stops", "page int", "response_id bigint")

    def _stop(self) -> float:
        return min((page for (page,) in self._stops.keys()), default=float("inf"))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before, changed = self._stop(), set()
        for row in rows:
            page = (row.page,)
            known = self._pages.getValue(page)
            if known is not None and (known[0], known[1]) >= (row.fetched, row.response_id):
                continue
            self._pages.updateValue(page, (row.fetched, row.response_id, row.products))
            if row.stops:
                self._stops.updateValue(page, (row.response_id,))
            elif self._stops.containsKey(page):
                self._stops.removeKey(page)
            changed.add(row.page)
        stop = self._stop()
        if stop != before:
            first, last = sorted((before, stop))
            changed.update(page for (page,) in self._pages.keys() if first <= page < last)
        for page in sorted(changed):
            yield Row(scan_id=key[0], page=page, products=self._pages.getValue((page,))[2] if page < stop else None)

    def close(self) -> None:
        pass


def changed_pages(responses: DataFrame) -> DataFrame:
    """Pages that each batch of a stream of responses changes, with their products; null
    for pages that give none."""
    usable = (F.col("status") == "ok") & F.col("valid")
    # a response without time or id is older than any other
    known = lambda column: F.coalesce(column, F.lit(-(2**63)))
    pages = api.parse_pages(responses).select(
        "scan_id", "page", known(F.unix_micros("fetched_at")).alias("fetched"), known(F.col("response_id")).alias("response_id"), "stops",
        F.when(usable, F.col("products")).alias("products"),
    )
    return pages.groupBy("scan_id").transformWithState(ScanPages(), _CHANGED_PAGE, "Update", "None")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages under `path`; none if nothing has been written there yet."""
    schema = f"{_CHANGED_PAGE}, batch bigint"
    try:
        return spark.read.schema(schema).parquet(path).select("scan_id", "page", "products", "batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _newest(pages: DataFrame) -> DataFrame:
    return pages.groupBy("scan_id", "page").agg(F.max_by("products", "batch").alias("products"), F.max("batch").alias("batch"))


def current_products(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current product table; empty before the first batch."""
    pages = _read(spark, os.path.join(state_dir, FOLDED)).union(_read(spark, os.path.join(state_dir, CHANGES)))
    return api.explode_products(_newest(pages)).select(*api.PRODUCT_COLUMNS)


def _store(state_dir: str, fold_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes, folded = os.path.join(state_dir, CHANGES), os.path.join(state_dir, FOLDED)
        numbered = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").parquet(os.path.join(changes, f"slot={batch_id % (2 * fold_every)}"))
        number, place = divmod(batch_id, fold_every)
        if place == fold_every - 1:
            last = _read(spark, os.path.join(folded, f"slot={(number + 1) % 2}"))
            _newest(last.union(_read(spark, changes))).write.mode("overwrite").parquet(os.path.join(folded, f"slot={number % 2}"))

    return apply


def run_api_products_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True, fold_every: int = FOLD_EVERY):
    """Start (or resume) the stream over the response files at `source`.

    With `available_now`, everything that has landed is processed and the
    call returns when done; otherwise the query keeps running and is
    returned to the caller. `fold_every` must stay the same for a `state_dir`.
    """
    reader = spark.readStream.schema(API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        changed_pages(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(_store(state_dir, fold_every))
        .option("checkpointLocation", os.path.join(state_dir, CHECKPOINT))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # a query keeps the settings that it was started with
    with session_setting(spark, _PROVIDER, _ROCKSDB), api.few_pages_at_once(spark):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
