"""Tests for day rollover in departure and arrival times, and its effect on connections."""

from __future__ import annotations

import datetime

from layover.functions.dates import arrival_minutes, departure_minutes
from layover.operators.itineraries import earliest_arrivals
from tests.builders import flight, make_flights_df
from tests.comparison import assert_rows

DAY = datetime.date(2005, 3, 7)
NEXT_DAY = datetime.date(2005, 3, 8)


def timed_flight(sched_dep_time, dep_delay, dep_time, elapsed, arr_time, **overrides):
    times = {
        "sched_dep_time": sched_dep_time,
        "dep_delay": dep_delay,
        "dep_time": dep_time,
        "arr_time": arr_time,
    }
    return flight(**times, elapsed=elapsed, sched_elapsed=None, **overrides)


def test_day_offset_is_derived_from_delay_and_elapsed_time(spark):
    cases = [
        (timed_flight(900, 5, 905, 115, 1100), 545, 660),
        (timed_flight(1100, 810, 30, 90, 200), 1470, 1560),
        (timed_flight(5, -7, 2358, 92, 130), -2, 90),
        (timed_flight(600, 1500, 700, 60, 800), 1860, 1920),
        (timed_flight(2350, 10, 2400, 60, 100), 1440, 1500),
        (timed_flight(1200, 0, 1200, 900, 300), 720, 1620),
        # Westbound flight: the destination's time zone is behind the origin's.
        (timed_flight(1000, 0, 1000, 50, 950), 600, 590),
        (timed_flight(2330, None, 20, None, 130), 1460, 1530),
        (timed_flight(None, None, 2300, None, 40), 1380, 1480),
        (timed_flight(2300, 70, None, 60, 110), 1450, 1510),
        (timed_flight(900, None, 975, 60, 2500), None, None),
    ]
    flights = make_flights_df(spark, [record for record, _, _ in cases])
    expected = [
        (record_id, departure, arrival)
        for record_id, (_, departure, arrival) in enumerate(cases, start=1)
    ]
    assert_rows(
        flights.select("record_id", departure_minutes(), arrival_minutes()), expected
    )


def test_earliest_arrivals_account_for_day_rollover(spark):
    flights = [
        timed_flight(1100, 810, 30, 90, 200, dest="LATE"),
        timed_flight(5, -7, 2358, 92, 130, dest="EARLY"),
    ]
    itineraries = earliest_arrivals(make_flights_df(spark, flights), "AAA")
    assert_rows(
        itineraries.select("airport", "arrival_minute"), [("LATE", 1560), ("EARLY", 90)]
    )
