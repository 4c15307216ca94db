"""Readers for the raw exports (Parquet landing tables or headed CSV files)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed raw table by name with its declared schema.

    Parquet keeps column statistics, so filters and projections written
    downstream are pushed into the scan.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is nothing there. Any other fault
    is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: tuple[str, ...] = ("N/A", "NA", "n/a", "#N/A", "NULL", "null", "NaN", "nan", ""),
) -> DataFrame:
    """Read a headed UTF-8 CSV export (quoted commas, doubled quotes, embedded
    newlines, optional byte-order mark) by header name into `schema`.

    Columns are read as text and cast with `try_cast`, so a malformed number
    becomes null instead of failing the job; the usual spreadsheet null tokens
    such as `N/A` are read as null. `multiLine` files cannot be split, so
    large exports should be converted to Parquet once and read with
    `read_table`.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    header = {c.lstrip("﻿"): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        if field.name in header:
            src = F.col(f"`{header[field.name]}`")
            src = F.when(~src.isin(*null_tokens), src)
            cols.append(src.try_cast(field.dataType).alias(field.name))
        elif field.name == "src_order":
            # Row position of the export: files are not split in multiLine
            # mode, so the id grows with the row order of each file.
            cols.append(F.monotonically_increasing_id().alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
