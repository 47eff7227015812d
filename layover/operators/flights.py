"""Projections, filters and sorts for flight data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.dates import (
    clock_text,
    format_flight_date,
    reverse_weekday,
    time_key,
)
from layover.functions.delays import delay_or_zero, status
from layover.functions.numeric import integer_divide
from layover.operators.ordering import sort_by_range
from layover.schemas import CLOCK_COLUMNS, DELAY_COLUMNS, DELAY_RECORD_SCHEMA

# Flight summary columns that follow the date and the actual departure and arrival times.
SUMMARY_FACTS = (
    "origin",
    "dest",
    "distance",
    "elapsed",
    "sched_elapsed",
    "dep_delay",
    "arr_delay",
)
MONTH_WEEKDAY_KEYS = 12 * 7


def summary_columns() -> list[Column | str]:
    """Return the ten flight summary columns. Null delays are preserved."""
    time_cols = [
        clock_text(F.col(name)).alias(name) for name in ("dep_time", "arr_time")
    ]
    return [format_flight_date().alias("flight_date"), *time_cols, *SUMMARY_FACTS]


def delayed_flights(flights: DataFrame, threshold: int = 1) -> DataFrame:
    """Return summaries of flights delayed by at least ``threshold`` minutes, with a ``delay_tag``:
    O for origin only, D for destination only, B for both."""
    dep_delayed = delay_or_zero("dep_delay") >= threshold
    arr_delayed = delay_or_zero("arr_delay") >= threshold
    is_delayed = dep_delayed | arr_delayed
    if threshold > 0:
        # Null delays cannot qualify, so compare the raw columns to allow Parquet predicate pushdown.
        is_delayed = (F.col("dep_delay") >= threshold) | (
            F.col("arr_delay") >= threshold
        )
    tag = F.when(dep_delayed & arr_delayed, "B").when(dep_delayed, "O").otherwise("D")
    return flights.filter(is_delayed).select(*summary_columns(), tag.alias("delay_tag"))


def delay_records(
    flights: DataFrame, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Select each flight's date, delays and route, replacing null delays with 0."""
    records = flights.select(*keep, *DELAY_RECORD_SCHEMA)
    return records.withColumns({name: delay_or_zero(name) for name in DELAY_COLUMNS})


def with_status(records: DataFrame) -> DataFrame:
    return records.withColumn("status", status())


def format_calendar(flights: DataFrame) -> DataFrame:
    """Add ``flight_date`` as MM/dd/yyyy and pad the four clock times to four characters."""
    time_cols = {name: clock_text(F.col(name)) for name in CLOCK_COLUMNS}
    return flights.withColumns({"flight_date": format_flight_date(), **time_cols})


def time_keys(flights: DataFrame) -> DataFrame:
    """Add the sort keys ``departure_key``, ``arrival_key`` and ``reverse_weekday``."""
    return flights.withColumns(
        {
            "departure_key": time_key(F.col("dep_time")),
            "arrival_key": time_key(F.col("arr_time")),
            "reverse_weekday": reverse_weekday(),
        }
    )


def _month_weekday_order() -> list[Column]:
    # There are only 84 month-weekday keys; adding record_id lets each span many partitions.
    return [F.asc("flight_month"), F.desc("day_of_week"), F.asc("record_id")]


def sort_month_weekday(flights: DataFrame) -> DataFrame:
    """Return delay records sorted by month ascending and weekday descending, ignoring the year."""
    return sort_by_range(delay_records(flights), _month_weekday_order())


def ordered_shards(
    flights: DataFrame, shards: int, key_range: int = MONTH_WEEKDAY_KEYS
) -> DataFrame:
    """Sort delay records by month and weekday and assign a ``shard`` number from fixed key ranges.

    Each shard spans ``key_range // shards`` keys and the last also takes the remainder. With more
    shards than keys, each key gets its own shard.
    """
    if shards < 1 or key_range < 1:
        raise ValueError("the shard count and the key range must be positive")
    shard = (F.col("flight_month") - 1) * 7 + reverse_weekday()
    if shards <= key_range:
        shard = F.least(integer_divide(shard, key_range // shards), F.lit(shards - 1))
    records = delay_records(flights).withColumn("shard", shard.cast("int"))
    return sort_by_range(records, ["shard", *_month_weekday_order()])
