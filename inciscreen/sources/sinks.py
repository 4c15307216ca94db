"""Sinks: tables, headed CSV, dashboard CSV with a byte-order mark, JSON
records and run snapshots.

Every writer replaces its target whole (`overwrite`), so re-running a job, or
running it again after it stopped half-way, leaves the same output as one
clean run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Stands for a quoted empty field while reading, to tell it from a null.
_EMPTY_TEXT = "\u0001"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at `path` with `df`; return the table as
    read back, which also cuts the lineage for later steps."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, target: str) -> DataFrame:
    """Replace a published table whole, never appending. `target` is a folder
    path, or `catalog:<name>` for a table of the session catalog."""
    if target.startswith("catalog:"):
        name = target.split(":", 1)[1]
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return df.sparkSession.table(name)
    return write_table(df, target)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """A table as `publish_table` left it at `target`."""
    return spark.table(target.split(":", 1)[1]) if target.startswith("catalog:") else spark.read.parquet(target)


def write_csv(df: DataFrame, path: str) -> int:
    """Write `df` as headed CSV files (one per partition, rows in partition
    order), quoting as needed, nulls as empty fields, empty text as `""`, text
    untrimmed. Returns the number of rows, counted while writing."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return written.get["rows"]


def read_csv_back(spark, path: str, schema) -> DataFrame:
    """Read files written by `write_csv` with the table's schema."""
    options = _CSV_OPTIONS | {"multiLine": "true", "emptyValue": _EMPTY_TEXT}
    back = spark.read.options(**options).schema(schema).csv(path)
    text = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return back.withColumns({c: F.when(back[c] != _EMPTY_TEXT, back[c]).when(back[c] == _EMPTY_TEXT, "") for c in text})


def write_dashboard_csv(df: DataFrame, path: str) -> None:
    """Export `df` for spreadsheet tools: every field quoted, nulls as empty
    fields, and each file starting with a UTF-8 byte-order mark and a header.

    The CSV writer cannot emit a byte-order mark, so each row is rendered with
    `to_csv` and a per-partition header line is put in front by `mapInPandas`
    before a plain text write.
    """
    cols = df.columns
    opts = {"quoteAll": "true", "escape": '"', "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    lines = df.select(F.to_csv(F.struct(*[F.col(c) for c in cols]), opts).alias("value"))
    header = "﻿" + ",".join('"' + c.replace('"', '""') + '"' for c in cols)

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            if first:
                first = False
                batch = pd.concat([pd.DataFrame({"value": [header]}), batch], ignore_index=True)
            yield batch
        if first:
            yield pd.DataFrame({"value": [header]})

    lines.mapInPandas(with_header, "value string").write.mode("overwrite").text(path)


def json_records(df: DataFrame, key: str) -> DataFrame:
    """One JSON object text per row under `record`, keys in column order,
    nulls kept as JSON null."""
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key), record.alias("record"))


def snapshot(df: DataFrame, root: str, stamp: str, name: str) -> bool:
    """Save `df` under `<root>/<stamp>/<name>` unless it is empty; return
    whether it was written."""
    if df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(os.path.join(root, stamp, name))
    return True
