"""Jobs that ingest, partition and merge incoming raw flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.operators import corrections, feeds
from layover.schemas import FLIGHT_SCHEMA, FLIGHT_KEY
from layover.sources.delimited import write_delimited
from layover.sources.flights import (
    classify_lines,
    read_flights_in_order,
    rejected_lines,
    rejection_reason,
    typed_field,
    valid_lines,
)
from layover.sources.headers import drop_headers
from layover.sources.keyed_table import KeyedTable
from layover.sources.quarantine import write_with_quarantine
from layover.sources.text import (
    read_lines,
    read_numbered_lines,
    read_ordered_lines,
    read_partitioned_lines,
    write_partitioned_lines,
)
from layover.sources.versions import VersionStore
from layover.workspace import materialize


def flight_csv_ingest(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load flight CSV files into a typed table, dropping headers and quarantining invalid lines.

    Each run writes a new version with rows=valid and rows=rejected partitions. It supersedes the
    previous version, so reruns do not create duplicates.
    """
    lines = classify_lines(
        drop_headers(read_ordered_lines(spark, input_path), "flights")
    )
    columns = {"record_id": F.col("line_id")} | {
        name: typed_field(name) for name in FLIGHT_SCHEMA
    }
    with VersionStore(spark, output_path).writing() as version_path:
        return write_with_quarantine(lines, columns, rejection_reason(), version_path)


def flight_summary(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export the date, times, route, distance, durations and delays of every valid flight line."""
    summaries = feeds.flight_summary(read_lines(spark, input_path))
    write_delimited(summaries, output_path)
    return summaries


def split_by_month(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write valid flight lines unchanged, partitioned by calendar month."""
    lines = valid_lines(read_lines(spark, input_path))
    write_partitioned_lines(
        lines, F.col("line"), output_path, "flight_month", range(1, 13)
    )
    return read_partitioned_lines(spark, output_path, "flight_month", "int")


def feed_quality_report(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write a data quality table with each file's valid line count and rejection reasons."""
    return materialize(feeds.feed_quality(read_lines(spark, input_path)), output_path)


def store_flight_history(
    spark: SparkSession, flights_path: str, table_path: str
) -> None:
    """Initialize the history table for later merges with the latest record for each flight."""
    table = KeyedTable(
        spark, table_path, FLIGHT_KEY, partition=corrections.history_partition()
    )
    if table.exists():
        raise FileExistsError(f"{table_path} already holds a flight history")
    history_df = corrections.history_versions(
        read_flights_in_order(spark, flights_path).drop("line")
    )
    table.create(
        history_df.withColumn("in_history", F.lit(True)), corrections.VERSION_ORDER
    )


def correction_preview(
    spark: SparkSession, delivery_path: str, history_path: str, output_path: str
) -> DataFrame:
    """Count per-field differences between an incoming batch and the flight history before merging.

    A merge overwrites every field with the incoming value, so a feed missing a column would erase
    its data. Such a feed shows up in this report as a field with many cleared values.
    """
    history_df = corrections.history_versions(
        read_flights_in_order(spark, history_path).drop("line")
    )
    incoming_df = corrections.delivered_versions(
        read_numbered_lines(spark, delivery_path)
    )
    return materialize(
        corrections.count_field_corrections(history_df, incoming_df), output_path
    )


def flight_corrections_merge(
    spark: SparkSession, delivery_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert incoming flight files into the history table, keeping each flight's latest version.

    Only the incoming flights are written, in a single commit. Replaying a batch, or applying an
    older batch after a newer one, leaves existing flights unchanged.
    """
    lines = read_numbered_lines(spark, delivery_path)
    with VersionStore(spark, quarantine_path).writing() as version_path:
        rejected_lines(lines).write.parquet(version_path)
    latest_df = corrections.latest_versions(corrections.delivered_versions(lines))
    incoming_df = materialize(latest_df.withColumn("in_history", F.lit(False)))
    table = KeyedTable(
        spark,
        table_path,
        FLIGHT_KEY,
        incoming_df.schema,
        corrections.history_partition(),
    )
    table.upsert(
        corrections.filter_upserts(incoming_df, table.stored_rows(incoming_df))
    )
    return table.read().withColumn("outcome", corrections.merge_outcome())
