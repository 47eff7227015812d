"""Incremental alerting on delayed arrivals in quick succession.

An alert is raised for an airport and minute when a flight arrives late and a different flight also
arrived late within the lookback window. State is one row per airport and minute, holding the minimum
and maximum flight id. This is enough to distinguish two flights from duplicate reports of one, can be
merged in any order, and bounds a hub's row count by elapsed time rather than traffic volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.dates import (
    MINUTES_PER_DAY,
    arrival_minutes,
    flight_date_epoch_minutes,
    flight_date,
)
from layover.functions.strings import joined
from layover.schemas import CLOCK_COLUMNS, DELAY_RECORD_SCHEMA, FLIGHT_KEY

# Flight columns required to compute alerts.
ALERT_INPUT_COLUMNS = (
    *DELAY_RECORD_SCHEMA,
    *CLOCK_COLUMNS,
    "flight_num",
    "elapsed",
    "sched_elapsed",
)
# Minutes are counted from 1970-01-01 in the airport's local time.
MINUTE_KEY = ("minute", "airport")
ALERT_SCHEMA = "airport string, arrived_at timestamp_ntz, flight string, other_flight string, worst_delay int"


def arrival_epoch_minute() -> Column:
    return flight_date_epoch_minutes() + arrival_minutes()


def exceeds_allowed_lateness(lateness_days: int) -> Column:
    """Check whether a record was received more than ``lateness_days`` after its flight date ended.

    The result depends only on the row, so a replay flags the same records as the live run.
    """
    deadline = flight_date_epoch_minutes() + (1 + lateness_days) * MINUTES_PER_DAY
    return F.unix_seconds("received_at") > deadline * 60


def _aggregate_by_minute(arrivals: DataFrame, *extra_aggs: Column) -> DataFrame:
    return arrivals.groupBy(*MINUTE_KEY).agg(
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.max("worst_delay").alias("worst_delay"),
        *extra_aggs,
    )


def aggregate_delays_by_minute(flights: DataFrame) -> DataFrame:
    """Aggregate delayed flights by airport and arrival minute, which may fall after the flight date."""
    flight_id = joined(FLIGHT_KEY, " ")
    delayed = flights.filter(F.col("arr_delay") > 0)
    return _aggregate_by_minute(
        delayed.withColumn("flight_date", flight_date()).select(
            arrival_epoch_minute().alias("minute"),
            F.col("dest").alias("airport"),
            flight_id.alias("least"),
            flight_id.alias("greatest"),
            F.col("arr_delay").alias("worst_delay"),
        )
    ).dropna(subset=MINUTE_KEY)


def _merge_minute_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the per-minute state, keeping previous values in the ``*_before`` columns."""
    previous_state = state.withColumns(
        {f"{name}_before": F.col(name) for name in ("least", "greatest")}
    )
    return _aggregate_by_minute(
        previous_state.unionByName(updates, allowMissingColumns=True),
        F.min("least_before").alias("least_before"),
        F.max("greatest_before").alias("greatest_before"),
        F.bool_or(F.col("least_before").isNull()).alias("has_news"),
    )


def get_updated_minutes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the minutes with new arrivals, merged with their existing state."""
    return (
        _merge_minute_state(state, updates).filter("has_news").select(*updates.columns)
    )


def detect_new_alerts(
    state: DataFrame, updates: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the alerts triggered after applying ``updates`` that ``state`` alone did not trigger."""
    lookback = (
        Window.partitionBy("airport").orderBy("minute").rangeBetween(-gap_minutes, 0)
    )
    windowed = _merge_minute_state(state, updates).select(
        *MINUTE_KEY,
        F.col("greatest").alias("flight"),
        F.min("least").over(lookback).alias("least"),
        F.max("greatest").over(lookback).alias("greatest"),
        F.max("worst_delay").over(lookback).alias("worst_delay"),
        (
            F.col("least_before").isNotNull()
            & (
                F.min("least_before").over(lookback)
                != F.max("greatest_before").over(lookback)
            )
        ).alias("held_before"),
    )
    flight = F.col("flight")
    min_flight = F.col("least")
    max_flight = F.col("greatest")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return windowed.filter((min_flight != max_flight) & ~F.col("held_before")).select(
        "airport",
        F.timestamp_add("minute", "minute", epoch).alias("arrived_at"),
        flight,
        F.when(flight == min_flight, max_flight)
        .otherwise(min_flight)
        .alias("other_flight"),
        "worst_delay",
    )
