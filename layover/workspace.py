"""Helpers for persisting intermediate results to shared storage, where they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from layover.filesystem import StorageDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. Previously unset keys are unset again on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="layover-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@functools.cache
def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = StorageDirectory(spark, get_checkpoint_dir(spark))
    dir_name = f"layover-{uuid.uuid4().hex}"
    checkpoint_dir.create_until_exit(dir_name)
    return f"{checkpoint_dir.path}/{dir_name}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in shared storage that is cleaned up when the application exits."""
    return f"{_scratch_root(spark)}/{uuid.uuid4().hex[:12]}-{label}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage. Use for results read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, for data of any size: persists to executor disks in compressed columnar format."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, in scratch space by default, and read it back.

    This gives Spark accurate size statistics. Joins broadcast the table if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise, so no hint is needed.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
