"""Helpers shared by the corpus operators: row keys, size-checked joins and
bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inciscreen.settings import materialize, shuffled

#: Rows of two longs that are still cheap to hold on every executor.
BROADCAST_ROWS = 500_000


def text_key(text: Column) -> Column:
    """Hash that tells apart rows that share an id but not a text."""
    return F.xxhash64(text)


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised table of narrow rows for broadcast if it has at most
    `max_rows` rows; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else shuffled(df)


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows whose (doc_id, text hash) is in `dropped`, which
    has the columns doc_id and text_key. Null ids match null ids."""
    gone = materialize(dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).distinct())
    match = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & text_key(docs["text"]).eqNullSafe(gone["_gone_key"])
    return docs.join(broadcast_small(gone), match, "left_anti")


def slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text column of each piece holds about
    `max_bytes` at most; a longer single text makes a piece of its own."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for row, n in enumerate(lengths):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n or 0
        if start < len(lengths):
            yield batch.slice(start)
