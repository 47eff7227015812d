"""Streaming jobs for flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.dates import MINUTES_PER_DAY
from layover.operators import alerts, arrivals, corrections
from layover.operators.flights import delay_records, with_status
from layover.operators.punctuality import monthly_punctuality
from layover.schemas import FLIGHT_KEY
from layover.sources.flights import parse_flights, rejected_lines
from layover.sources.keyed_table import KeyedTable
from layover.sources.versions import VersionStore
from layover.streaming import running
from layover.streaming.running import TriggerConfig
from layover.workspace import cached


def stream_monthly_punctuality(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the monthly punctuality report as flight records arrive."""
    report = monthly_punctuality(
        parse_flights(running.stream_lines(spark, input_path, pace))
    )
    report_store = VersionStore(spark, output_path)

    def process_batch(monthly_stats: DataFrame, batch_id: int) -> None:
        running.publish_report(monthly_stats, report_store, batch_id)

    running.run_aggregation(report, "complete", process_batch, output_path, pace)
    return running.read_latest_version(spark, report_store, report.schema)


def stream_route_by_status(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming flights exactly once to a table partitioned by punctuality status.

    To read a single status, load the records subdirectory and filter on status. Spark then prunes
    the other partitions and reads only files from committed batches.
    """
    records = with_status(
        delay_records(running.stream_flights(spark, input_path, pace))
    )
    path = f"{output_path}/records"
    writer = (
        records.writeStream.format("parquet").partitionBy("status").option("path", path)
    )
    running.run(writer, output_path, pace)
    return spark.read.schema(records.schema).parquet(path)


def stream_flight_upsert(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest version of each flight as files arrive, quarantining invalid lines.

    An older version that arrives out of order is counted but never replaces a newer one. A text
    file's received time is its modification time; ties between files are broken arbitrarily.
    """

    def merge_versions(versions: DataFrame) -> DataFrame:
        return corrections.latest_versions(
            versions, version_count=F.sum("version_count")
        )

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        versions = corrections.delivered_versions(running.with_line_ids(batch))
        return merge_versions(versions.withColumn("version_count", F.lit(1)))

    lines = running.stream_lines(spark, input_path, pace)
    schema = deduplicate_batch(running.empty_batch(lines)).schema
    table = KeyedTable(
        spark,
        f"{output_path}/flights",
        FLIGHT_KEY,
        schema,
        corrections.history_partition(),
    )
    quarantine = VersionStore(spark, f"{output_path}/rejected")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        running.write_batch_if_nonempty(
            rejected_lines(running.with_line_ids(batch)), quarantine, batch_id
        )
        with cached(deduplicate_batch(batch)) as incoming:
            table.upsert(merge_versions(table.with_stored_rows(incoming)), batch_id)

    running.run_batches(lines, process_batch, output_path, pace)
    return table.read()


def stream_latest_delayed_arrivals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the two latest delayed arrivals per airport, allowing out-of-order input.

    Each batch writes the airports it updated as a new version of the output.
    """
    flights = running.stream_flights(spark, input_path, pace)
    delayed = flights.filter(F.col("arr_delay") > 0).select(*arrivals.ARRIVAL_COLUMNS)
    schema = arrivals.latest_delayed_arrivals(running.empty_batch(delayed)).schema
    table = KeyedTable(spark, output_path, ["dest"], schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(arrivals.latest_delayed_arrivals(batch)) as incoming:
            table.upsert(
                arrivals.merge_latest_arrivals(table.with_stored_rows(incoming)),
                batch_id,
            )

    running.run_batches(delayed, process_batch, output_path, pace)
    return table.read().select(
        "dest",
        "delayed_count",
        *[
            F.col(struct_col)[field].alias(f"{struct_col}_{field}")
            for struct_col in ("last", "prev")
            for field in ("record_id", "arr_delay")
        ],
    )


def stream_delay_alerts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
    gap_minutes: int = 60,
    lateness_days: int = 2,
) -> DataFrame:
    """Emit an alert as soon as two delayed arrivals in quick succession are detected.

    Each batch appends its alerts to the alerts subdirectory. Flights reported more than the allowed
    lateness after their date are written to too_late instead of triggering a stale alert. Files may
    also arrive out of order by the same number of days. Older arrivals are evicted to keep the state
    bounded, and flights that landed in the evicted time range are also written to too_late.
    """
    alert_store, late_store = (
        VersionStore(spark, f"{output_path}/{name}") for name in ("alerts", "too_late")
    )
    state_versions = VersionStore(spark, f"{output_path}/arrivals")
    state_versions.claim(gap_minutes=gap_minutes, lateness_days=lateness_days)
    partition_minutes = max(
        lateness_days * MINUTES_PER_DAY, gap_minutes, MINUTES_PER_DAY
    )
    retention_minutes = (2 * lateness_days + 2) * MINUTES_PER_DAY + gap_minutes
    minute = F.col("minute")
    state = KeyedTable(
        spark,
        f"{output_path}/arrivals",
        alerts.MINUTE_KEY,
        partition=F.floor(minute / partition_minutes),
    )
    lines = running.stream_lines(spark, input_path, pace)
    flights = parse_flights(
        lines, alerts.ALERT_INPUT_COLUMNS, keep=["file_name", "received_at", "line"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_versions.has(batch_id):
            return
        is_stale = alerts.exceeds_allowed_lateness(lateness_days)
        if (horizon := state.horizon()) is not None:
            is_stale |= (
                alerts.arrival_epoch_minute() - gap_minutes
                < horizon * partition_minutes
            )
        is_stale = F.coalesce(is_stale, F.lit(False))
        with cached(batch), cached(
            alerts.aggregate_delays_by_minute(batch.filter(~is_stale))
        ) as incoming:
            late_records = batch.filter(is_stale).select(
                "file_name", "received_at", "line"
            )
            running.write_batch_if_nonempty(late_records, late_store, batch_id)
            lookup_minutes = F.explode(
                F.array(minute - gap_minutes, minute, minute + gap_minutes)
            )
            stored = state.read_beside(incoming.withColumn("minute", lookup_minutes))
            running.write_batch_if_nonempty(
                alerts.detect_new_alerts(stored, incoming, gap_minutes),
                alert_store,
                batch_id,
            )
            min_received_minute = F.min(F.unix_seconds("received_at")) / 60
            horizon = batch.agg(
                F.floor((min_received_minute - retention_minutes) / partition_minutes)
            ).first()[0]
            # Update the state last so that a replayed batch sees the same stored arrivals.
            state.upsert(
                alerts.get_updated_minutes(stored, incoming), batch_id, horizon
            )

    running.run_batches(flights, process_batch, output_path, pace)
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(
        *alert_store.complete().values()
    )
