"""Where jobs write, and the run stamp of a job.

Jobs write their tables under the shared folder that the cluster names in
`spark.checkpoint.dir` (every executor and the driver can reach it), in a
sub-folder `inciscreen/`; without that setting, under the session's
warehouse folder. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SUBDIR = "inciscreen"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session: the checkpoint
    folder, else the session's warehouse folder (also cluster storage)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return path.rstrip("/")


def output_root(spark: SparkSession, *parts: str) -> str:
    """A path under the job output folder in the shared folder."""
    return os.path.join(shared_dir(spark), OUTPUT_SUBDIR, *parts)


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Run start time as `yyyyMMdd_HHmmss` (UTC), the snapshot folder name."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the session's reliable checkpoint folder and continue from
    there, so a table that is read twice is computed once and its lineage is
    cut (a lost executor re-reads it instead of recomputing it)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Give the setting `name` another value for the queries that start within the
    block; afterwards the session has its own value again."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffled(df: DataFrame) -> DataFrame:
    """Have `df` joined by shuffle. Spark guesses the size of a table that was unfolded
    from packed columns from the packed ones, and would send a large one to the driver
    to broadcast it."""
    return df.hint("merge")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has
    cores (a small file of one row group) before row-heavy text work. Large
    inputs already come in many splits and are left as they are, so this
    never adds a shuffle at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
