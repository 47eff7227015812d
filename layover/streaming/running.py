"""Helpers for reading a directory as a stream and running streaming queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from layover.schemas import FLIGHT_TABLE_SCHEMA, LINE_TABLE_SCHEMA, to_ddl
from layover.sources.flights import parse_flights
from layover.sources.tables import is_table
from layover.sources.text import file_name_from_uri, position_in_file, fail_if_parquet
from layover.sources.versions import VersionStore
from layover.workspace import cached

BatchHandler = Callable[[DataFrame, int], None]

PROGRESS_FOLDER = "_progress"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: files per micro-batch, and whether and how often to poll for new files.

    The input format is detected from the files present at startup. Set ``parquet`` to stream Parquet
    from a directory that is still empty; a text stream fails on a Parquet file.
    """

    files_per_batch: int = 1000
    follow: bool = False
    poll_seconds: int = 10
    parquet: bool = False


def _create_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )


def stream_lines(spark: SparkSession, path: str, trigger: TriggerConfig) -> DataFrame:
    """Stream ``file_name``, ``received_at`` and ``line`` from a directory of text or Parquet files."""
    if trigger.parquet or is_table(spark, path):
        return (
            _create_stream_reader(spark, trigger)
            .schema(to_ddl(LINE_TABLE_SCHEMA))
            .parquet(path)
        )
    return (
        _create_stream_reader(spark, trigger)
        .text(path)
        .select(
            file_name_from_uri(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("_metadata.file_block_start").alias("block_start"),
            fail_if_parquet(F.col("value")).alias("line"),
        )
    )


def with_line_ids(batch: DataFrame) -> DataFrame:
    """Ensure a batch from ``stream_lines`` has a ``line_id`` that increases within each file."""
    if "line_id" in batch.columns:
        return batch
    return batch.withColumn("line_id", position_in_file(F.col("block_start"))).select(
        *LINE_TABLE_SCHEMA
    )


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for deriving output schemas."""
    return stream.sparkSession.createDataFrame([], stream.schema)


def _generate_sequential_ids(starts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Generate sequential IDs from each start value, since Spark has no row counter for streams."""
    offsets = Counter()
    for batch in starts:
        runs, ids = pc.run_end_encode(batch), []
        for start, run_length in zip(
            runs.values.to_pylist(), np.diff(runs.run_ends, prepend=0).tolist()
        ):
            ids.append(start + offsets[start] + np.arange(run_length))
            offsets[start] += run_length
        yield pa.array(np.concatenate(ids))


def stream_flights(spark: SparkSession, path: str, trigger: TriggerConfig) -> DataFrame:
    """Stream ``record_id`` and the 29 flight fields. For CSV input, IDs increase from a per-file hash."""
    if trigger.parquet or is_table(spark, path):
        return (
            _create_stream_reader(spark, trigger)
            .schema(to_ddl(FLIGHT_TABLE_SCHEMA))
            .parquet(path)
        )
    start_id = F.shiftrightunsigned(F.xxhash64("file_name", "received_at"), 2) + F.col(
        "block_start"
    )
    record_id = F.arrow_udf(_generate_sequential_ids, "long").asNondeterministic()(
        start_id
    )
    return parse_flights(
        stream_lines(spark, path, trigger).withColumn("record_id", record_id),
        keep=["record_id"],
    )


def run(writer: DataStreamWriter, output_path: str, trigger: TriggerConfig) -> None:
    """Process all available files, and keep polling for new ones if ``trigger.follow`` is set."""
    if trigger.follow:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{output_path}/{PROGRESS_FOLDER}"
    ).awaitTermination()


def run_batches(
    stream: DataFrame, handler: BatchHandler, output_path: str, trigger: TriggerConfig
) -> None:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed on restart."""
    run(stream.writeStream.foreachBatch(handler), output_path, trigger)


def run_aggregation(
    aggregates: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    output_path: str,
    trigger: TriggerConfig,
) -> None:
    """Like ``run_batches``, for a streaming aggregation in ``complete`` or ``update`` output mode."""

    def commit_then_handle(batch: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a batch is fully consumed, which the handler may not do.
        with cached(batch):
            batch.count()
            handler(batch, batch_id)

    run(
        aggregates.writeStream.outputMode(output_mode).foreachBatch(commit_then_handle),
        output_path,
        trigger,
    )


def write_batch_idempotent(
    df: DataFrame, version_store: VersionStore, batch_id: int
) -> None:
    """Write a batch as version ``batch_id``, unless that version is already committed."""
    if not version_store.has(batch_id):
        with version_store.writing(batch_id) as path:
            df.write.parquet(path)


def write_batch_if_nonempty(
    df: DataFrame, version_store: VersionStore, batch_id: int
) -> None:
    """Like ``write_batch_idempotent``, but creates no directory for an empty batch."""
    with cached(df):
        if df.count():
            write_batch_idempotent(df, version_store, batch_id)


def read_latest_version(
    spark: SparkSession, version_store: VersionStore, schema: StructType | str
) -> DataFrame:
    """Read the latest committed version, or return an empty DataFrame if there is none."""
    return spark.read.schema(schema).parquet(
        *list(version_store.complete().values())[-1:]
    )


def publish_report(df: DataFrame, version_store: VersionStore, batch_id: int) -> None:
    """Publish a new version of a small report, retaining the previous one for in-flight readers."""
    write_batch_idempotent(df.repartition(1), version_store, batch_id)
    version_store.release_before(batch_id - 1)
