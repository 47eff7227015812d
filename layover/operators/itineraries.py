"""Feasible passenger itineraries, in which each flight departs after the previous one arrives."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.dates import arrival_minutes, departure_minutes, flight_date
from layover.operators.graph import was_flown
from layover.workspace import materialize

STOP_KEY = ["flight_date", "airport"]


def find_busiest_origin(flights: DataFrame) -> str | None:
    """Return the airport with the most departures, breaking ties alphabetically."""
    departure_counts = flights.groupBy("origin").count()
    return departure_counts.agg(
        F.min_by("origin", F.struct(-F.col("count"), "origin"))
    ).first()[0]


def _aggregate_departures(flights: DataFrame) -> DataFrame:
    """Return the earliest arrival (``lands``) per date, route and departure minute (``leaves``)."""
    flight_times = flights.filter(was_flown()).select(
        flight_date().alias("flight_date"),
        F.col("origin").alias("airport"),
        "dest",
        departure_minutes().alias("leaves"),
        arrival_minutes().alias("lands"),
    )
    return (
        flight_times.groupBy(*STOP_KEY, "dest", "leaves")
        .agg(F.min("lands").alias("lands"))
        .dropna()
    )


def _extend_journeys(next_legs: DataFrame) -> DataFrame:
    return next_legs.select(
        "flight_date",
        F.col("dest").alias("airport"),
        F.col("lands").alias("arrival_minute"),
        F.size("route").alias("legs"),
        F.array_append("route", F.col("dest")).alias("route"),
    )


def _select_earliest_journeys(journeys: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("arrival_minute", "legs", "route")).alias("best")
    return materialize(
        journeys.groupBy(*STOP_KEY).agg(earliest).select(*STOP_KEY, "best.*")
    )


def earliest_arrivals(
    flights: DataFrame, origin: str | None, transfer_minutes: int = 30
) -> DataFrame:
    """For each date, find the earliest ``arrival_minute`` from ``origin`` at every other reachable
    ``airport`` using that date's flights, with the fewest ``legs`` needed and one such ``route``.

    Minutes are measured from the start of the date in each airport's local time. All dates are
    searched at once, and each iteration extends only the journeys improved by the previous one.
    Keeping one journey per date and airport avoids a cross join of arrivals and departures.
    """
    departures = materialize(
        _aggregate_departures(flights).filter(F.col("dest") != origin)
    )
    direct_flights = departures.filter(F.col("airport") == origin).withColumn(
        "route", F.array("airport")
    )
    journeys = _select_earliest_journeys(_extend_journeys(direct_flights))
    is_valid_connection = F.col("leaves") >= F.col("arrival_minute") + transfer_minutes
    for leg_count in itertools.count(1):
        frontier = journeys.filter(F.col("legs") == leg_count)
        if frontier.isEmpty():
            break
        extended = _extend_journeys(
            frontier.join(departures, STOP_KEY).filter(is_valid_connection)
        )
        journeys = _select_earliest_journeys(journeys.union(extended))
    return journeys
