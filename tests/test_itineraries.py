"""Check earliest arrivals against a brute-force search over all itineraries."""

from __future__ import annotations

import datetime
import itertools
from collections import Counter, defaultdict

from layover.jobs import reports
from layover.plans import routes
from layover.plans.sql import flight_timestamps_sql
from tests.builders import flight_line, write_files
from tests.comparison import assert_rows, sql_rows

DAY = datetime.date(2005, 3, 7)


def leg(origin, dest, dep_time, arr_time, **overrides):
    times = {"sched_dep_time": dep_time, "dep_time": dep_time, "arr_time": arr_time}
    return flight_line(origin=origin, dest=dest, **(times | overrides))


def load_timetables(data_dir):
    sql = f"""
    SELECT flight_date, origin, dest, leaves, date_diff('minute', flight_date, landed_at)
    FROM {flight_timestamps_sql("flights")} WHERE cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1
        AND left_at IS NOT NULL AND landed_at IS NOT NULL"""
    timetables = defaultdict(lambda: defaultdict(list))
    for day, origin, *flight in sql_rows(sql, data_dir):
        timetables[day][origin].append(flight)
    return timetables


def reachable_arrivals(timetable, airport, previous_arrival):
    return {
        (dest, arrival)
        for dest, departure, arrival in timetable[airport]
        if departure >= previous_arrival + 30
    }


def earliest_arrivals_by_brute_force(timetable, origin):
    min_legs, frontier = {}, {(origin, float("-inf"))}
    for legs in itertools.count(1):
        frontier = {
            stop for state in frontier for stop in reachable_arrivals(timetable, *state)
        } - min_legs.keys()
        if not frontier:
            break
        min_legs |= dict.fromkeys(frontier, legs)
    latest_first = sorted(min_legs.items(), reverse=True)
    return {
        airport: (arrival, legs)
        for (airport, arrival), legs in latest_first
        if airport != origin
    }


def test_itineraries_minimize_arrival_time_then_leg_count(spark, data_dir):
    departure_counts = Counter(
        origin for (origin,) in sql_rows("SELECT origin FROM flights", data_dir)
    )
    hub = max(sorted(departure_counts), key=departure_counts.get)
    timetables = load_timetables(data_dir)
    result = routes.earliest_arrivals(spark, data_dir)
    expected = [
        (day, airport, *best)
        for day, timetable in timetables.items()
        for airport, best in earliest_arrivals_by_brute_force(timetable, hub).items()
    ]
    assert expected
    assert_rows(result.drop("route"), expected)

    for itinerary in result.collect():
        frontier, timetable = {(hub, float("-inf"))}, timetables[itinerary.flight_date]
        for airport in itinerary.route[1:]:
            frontier = {
                stop
                for state in frontier
                for stop in reachable_arrivals(timetable, *state)
                if stop[0] == airport
            }
        assert (itinerary.airport, itinerary.arrival_minute) in frontier
        assert (itinerary.route[0], len(itinerary.route)) == (hub, itinerary.legs + 1)


def test_itineraries_respect_minimum_connection_time_and_midnight_rollover(
    spark, tmp_path, out
):
    lines = [
        leg("S", "A", 600, 700),
        leg("A", "B", 729, 800),
        leg("A", "B", 730, 900),
        leg("S", "B", 1000, 1100),
        leg("S", "C", 500, 600, cancelled=1),
        leg("S", "C", 500, None),
        leg("B", "C", 20, 130, sched_dep_time=2340),
        leg("B", "D", 2300, 40),
        leg("B", "S", 1200, 1300),
    ]
    assert_rows(
        reports.earliest_arrivals(
            spark, write_files(tmp_path / "in", {"a.csv": lines}), "S", out
        ),
        [
            (DAY, "A", 420, 1, ["S", "A"]),
            (DAY, "B", 540, 2, ["S", "A", "B"]),
            (DAY, "C", 1530, 2, ["S", "B", "C"]),
            (DAY, "D", 1480, 2, ["S", "B", "D"]),
        ],
    )


def test_empty_input_returns_no_arrivals(spark, empty_tables):
    assert routes.earliest_arrivals(spark, empty_tables).isEmpty()
