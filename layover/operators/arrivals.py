"""Sequence analysis of flight delays by airport and by aircraft."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.dates import day_key, time_key
from layover.functions.delays import (
    is_arrival_delayed,
    is_departure_delayed,
    delay_or_zero,
)
from layover.functions.strings import code_point_sum
from layover.operators.ordering import with_previous, with_exclusive_prefix_sum
from layover.operators.relational import top_per_group
from layover.schemas import CALENDAR_COLUMNS

# The columns of a flight that describe its arrival.
ARRIVAL_COLUMNS = ("record_id", *CALENDAR_COLUMNS, "dest", "arr_time", "arr_delay")
# Arrivals after midnight keep their flight date. Null times sort first within a day.
ARRIVAL_ORDER = ("day_key", "arr_time", "record_id")
# Placeholder tail numbers used when the aircraft is unknown.
PLACEHOLDER_TAIL_NUMBERS = ("", "000000")


def filter_delayed_arrivals(flights: DataFrame) -> DataFrame:
    """Filter to delayed arrivals and add the ``day_key`` column used by ``ARRIVAL_ORDER``."""
    return flights.filter(F.col("arr_delay") > 0).withColumn("day_key", day_key())


def _previous_columns(names: Sequence[str]) -> list[Column]:
    return [F.col("previous")[name].alias(f"prev_{name}") for name in names]


def previous_delayed_arrival(
    flights: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each delayed arrival with the previous delayed arrival at the same airport.

    The columns in ``extra_cols`` are included for both flights.
    """
    arrivals = filter_delayed_arrivals(flights).select(
        "dest",
        *ARRIVAL_ORDER,
        time_key(F.col("arr_time")).alias("arrival_key"),
        "arr_delay",
        *extra_cols,
    )
    lag_cols = ["arrival_key", "arr_delay", *extra_cols]
    paired = with_previous(arrivals, ["dest"], ARRIVAL_ORDER, ["record_id", *lag_cols])
    return paired.select(
        "record_id", "dest", *lag_cols, *_previous_columns(["record_id", *lag_cols])
    )


def previous_arrival_in_bucket(
    flights: DataFrame, num_buckets: int = 12, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each delayed arrival with the previous one in the same airport bucket.

    Each bucket is sorted by airport code first, so an airport's first arrival is paired with
    the preceding airport's last arrival.
    """
    bucket = (code_point_sum(F.col("dest")) % num_buckets).cast("int").alias("bucket")
    arrivals = filter_delayed_arrivals(flights).select(
        bucket, "dest", *ARRIVAL_ORDER, *extra_cols
    )
    lag_cols = ["record_id", "dest", *extra_cols]
    paired = with_previous(arrivals, ["bucket"], ["dest", *ARRIVAL_ORDER], lag_cols)
    return paired.select(
        "record_id", "bucket", "dest", *extra_cols, *_previous_columns(lag_cols)
    )


def find_delayed_arrival_runs(flights: DataFrame, min_length: int = 2) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive delayed arrivals at each airport.

    Uses gaps-and-islands grouping: arrivals in a run share the same count of prior on-time arrivals.
    """
    timed_flights = flights.filter(F.col("arr_time").isNotNull()).withColumn(
        "day_key", day_key()
    )
    arrivals = timed_flights.select("dest", *ARRIVAL_ORDER, "arr_delay")
    sort_key = F.struct(*ARRIVAL_ORDER)
    return (
        with_exclusive_prefix_sum(
            arrivals, ["dest"], ARRIVAL_ORDER, "punctual_before", ~is_arrival_delayed()
        )
        .filter(is_arrival_delayed())
        .groupBy("dest", "punctual_before")
        .agg(
            F.min(sort_key)["record_id"].alias("first_record_id"),
            F.max(sort_key)["record_id"].alias("last_record_id"),
            F.count("*").alias("run_length"),
            F.sum("arr_delay").alias("delay_minutes"),
        )
        .filter(F.col("run_length") >= min_length)
        .drop("punctual_before")
    )


def count_knock_on_delays(flights: DataFrame) -> DataFrame:
    """Count, per airport, how often a late inbound aircraft departed late on its next leg that day."""
    operated_flights = flights.filter(
        F.col("sched_dep_time").isNotNull()
        & ~F.col("cancelled").eqNullSafe(1)
        & ~F.col("tail_num").isin(*PLACEHOLDER_TAIL_NUMBERS)
    )
    order_cols = ["sched_dep_time", "record_id"]
    legs = operated_flights.select(
        "tail_num",
        day_key().alias("day_key"),
        *order_cols,
        "origin",
        "dest",
        "arr_delay",
        "dep_delay",
    )
    paired = with_previous(
        legs, ["tail_num", "day_key"], order_cols, ["dest", "arr_delay"]
    )
    is_late_inbound = delay_or_zero("previous.arr_delay") > 0
    is_knock_on = is_late_inbound & is_departure_delayed()
    return (
        paired.filter(F.col("previous.dest") == F.col("origin"))
        .groupBy(F.col("origin").alias("airport"))
        .agg(
            F.count("*").alias("turnarounds"),
            F.count_if(is_late_inbound).alias("late_inbound"),
            F.count_if(is_knock_on).alias("knock_ons"),
            F.sum(F.when(is_knock_on, F.col("dep_delay")).otherwise(0)).alias(
                "knock_on_minutes"
            ),
        )
    )


def merge_latest_arrivals(summaries: DataFrame) -> DataFrame:
    """Merge a few partial summaries per airport, summing counts and keeping the latest two arrivals."""
    arrivals = F.concat(F.collect_list("last"), F.collect_list("prev"))
    merged = summaries.groupBy("dest").agg(
        F.sum("delayed_count").alias("delayed_count"),
        F.sort_array(arrivals, asc=False).alias("latest"),
    )
    last = F.get("latest", 0).alias("last")
    prev = F.get("latest", 1).alias("prev")
    return merged.select("dest", "delayed_count", last, prev)


def latest_delayed_arrivals(flights: DataFrame) -> DataFrame:
    """Return each airport's ``delayed_count`` and latest two delayed arrivals (``last``, ``prev``)."""
    arrivals = filter_delayed_arrivals(flights)
    counts = arrivals.groupBy("dest").agg(F.count("*").alias("delayed_count"))
    arrival = F.struct(*ARRIVAL_ORDER, "arr_delay")
    rank = F.col("place")
    last_two = top_per_group(
        arrivals, ["dest"], [F.desc(name) for name in ARRIVAL_ORDER], 2
    ).select(
        "dest",
        F.when(rank == 1, arrival).alias("last"),
        F.when(rank == 2, arrival).alias("prev"),
    )
    return merge_latest_arrivals(counts.unionByName(last_two, allowMissingColumns=True))
