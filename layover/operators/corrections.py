"""Deduplicate repeated and corrected flight records, keeping the latest version of each.

A *version* is a flight's 29 fields plus its ``flight_date`` and provenance columns. History rows
have a null ``received_at``, so any incoming record takes precedence over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.dates import flight_date
from layover.operators.relational import latest_per_key
from layover.schemas import FLIGHT_SCHEMA, FLIGHT_KEY
from layover.sources.flights import parse_flights
from layover.workspace import materialize

VERSION_ORDER = ("received_at", "line_id")
# The fields that can differ between two versions of the same flight.
CORRECTABLE_COLUMNS = tuple(
    name
    for name in FLIGHT_SCHEMA
    if name not in (*FLIGHT_KEY, "flight_year", "flight_month", "day_of_month")
)


def history_partition() -> Column:
    """Return the partition key for stored flights: the flight's month as a yyyyMM integer."""
    return F.year("flight_date") * 100 + F.month("flight_date")


def history_versions(flights: DataFrame) -> DataFrame:
    """Convert stored flights to versions, with ``record_id`` deciding precedence among them."""
    return flights.withColumnRenamed("record_id", "line_id").withColumns(
        {"flight_date": flight_date(), "received_at": F.lit(None).cast("timestamp")}
    )


def delivered_versions(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into versions, dropping invalid lines."""
    return parse_flights(lines, keep=VERSION_ORDER).withColumn(
        "flight_date", flight_date()
    )


def latest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each flight, with any named aggregates over all its versions."""
    return latest_per_key(versions, FLIGHT_KEY, VERSION_ORDER, **aggregates)


def filter_upserts(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Keep the incoming versions (one per flight) that are new or supersede the current version.
    ``in_history`` is copied from ``current``; otherwise only its key and version order are read.
    """
    key = F.struct(*FLIGHT_KEY)
    version = F.struct(*VERSION_ORDER)
    existing = current.select(key.alias("key"), version.alias("rank"), "in_history")
    return (
        incoming.drop("in_history")
        .join(existing, key == F.col("key"), "left")
        .filter(F.col("rank").isNull() | (version > F.col("rank")))
        .fillna(False, ["in_history"])
        .select(*incoming.columns)
    )


def merge_outcome() -> Column:
    """Label a flight as ``kept`` from the history, or ``updated`` or ``inserted`` by the merge."""
    return (
        F.when(F.col("received_at").isNull(), "kept")
        .when(F.col("in_history"), "updated")
        .otherwise("inserted")
    )


def count_field_corrections(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count, per ``field``, the history values that incoming versions leave ``unchanged``,
    ``changed`` (to another value), ``filled`` (from null) or ``cleared`` (to null).

    Only history rows that match an incoming flight are deduplicated.
    """
    key = F.struct(*FLIGHT_KEY)
    values = F.array(*[F.col(name).cast("string") for name in CORRECTABLE_COLUMNS])
    after = materialize(
        latest_versions(incoming).select(key.alias("key"), values.alias("new"))
    )
    matched_history = history.join(after, key == F.col("key"), "left_semi")
    before = latest_versions(matched_history).select(
        key.alias("key"), values.alias("old")
    )
    compared = before.join(after, "key").withColumn(
        "field", F.lit(list(CORRECTABLE_COLUMNS))
    )
    old, new = F.col("old"), F.col("new")
    return (
        compared.select(F.inline(F.arrays_zip("field", "old", "new")))
        .groupBy("field")
        .agg(
            F.count_if(old.eqNullSafe(new)).alias("unchanged"),
            F.count_if(old != new).alias("changed"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        )
    )
