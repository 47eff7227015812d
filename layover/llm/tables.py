"""Helpers for reading input tables and writing intermediate tables in corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from layover.filesystem import StorageDirectory
from layover.plans.tables import table_path
from layover.workspace import configured, scratch_path, materialize

# Keep Arrow batches small: executors hold several off-heap copies of each batch of long texts.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = "8m"
# Clean up shuffle files, which are no longer needed once the table is written.
WRITE_CONF = {
    BATCH_SETTING: SMALL_BATCH,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# A file below this size is usually one row group, which only one task can read.
SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def coalesce_to_size(rows: DataFrame, target_bytes: int) -> DataFrame:
    """Coalesce partitions to about ``target_bytes`` without a shuffle, keeping enough to use all cores."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        _estimate_size_bytes(rows) // target_bytes,
    )
    return rows.coalesce(num_partitions) if num_partitions < 2**31 else rows


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger inputs are returned unchanged."""
    if _estimate_size_bytes(df) > SMALL_FILE_BYTES:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < 2 * len(df.inputFiles()) <= parallelism
        else df
    )


def set_default_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, SMALL_BATCH))


def checkpoint_to_storage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to shared storage and return the stored table, which survives executor loss."""
    with configured(rows.sparkSession, WRITE_CONF):
        return materialize(rows, path)


@contextmanager
def interim(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a large temporary table with ``checkpoint_to_storage`` and delete it on exit."""
    parent, name = scratch_path(rows.sparkSession, "interim").rsplit("/", 1)
    try:
        yield checkpoint_to_storage(rows, f"{parent}/{name}")
    finally:
        StorageDirectory(rows.sparkSession, parent).discard(name)
