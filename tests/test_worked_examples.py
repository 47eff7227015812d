"""Check hand-computed results to catch bugs shared by a query and its reference SQL."""

from __future__ import annotations

from layover.operators import arrivals, enrolments, lookups, punctuality
from layover.plans import dataflow
from layover.plans import flights as flight_plans
from layover.schemas import FLIGHT_TABLE_SCHEMA
from tests.builders import (
    flight,
    make_flights_df,
    make_df,
    numbered_flights,
    write_table,
)
from tests.comparison import assert_rows

AIRPORT_SCHEMA = {"line_id": "bigint", "iata": "string", "airport": "string"}
CARRIER_SCHEMA = {"line_id": "bigint", "code": "string", "description": "string"}
ENROLMENT_SCHEMA = {"uid": "string", "course_id": "string", "district": "string"}


def test_delayed_arrival_runs(spark):
    delays = {900: 5, 800: 7, 1000: None, 1100: 3, 1200: 0, 1300: 1, None: 0, 1400: 2}
    flights = [flight(arr_time=time, arr_delay=delay) for time, delay in delays.items()]
    flights += [
        flight(arr_time=1, arr_delay=4, day_of_month=8),
        flight(dest="CCC", arr_delay=9),
    ]
    runs_df = arrivals.find_delayed_arrival_runs(make_flights_df(spark, flights))
    assert_rows(runs_df, [("BBB", 2, 1, 2, 12), ("BBB", 6, 9, 3, 7)])


def test_knock_on_delays(spark):
    flights = [
        flight(sched_dep_time=600, origin="A", dest="B", arr_delay=20),
        flight(sched_dep_time=700, origin="B", dest="X", cancelled=1),
        flight(sched_dep_time=800, origin="B", dest="A", dep_delay=15, arr_delay=5),
        flight(sched_dep_time=900, origin="A", dest="B", dep_delay=0, arr_delay=None),
        flight(sched_dep_time=1000, origin="B", dest="C", dep_delay=30, arr_delay=30),
        flight(
            sched_dep_time=1100,
            origin="ELSEWHERE",
            dest="A",
            dep_delay=30,
            arr_delay=30,
        ),
        flight(sched_dep_time=1200, origin="A", dep_delay=9, tail_num="000000"),
    ]
    assert_rows(
        arrivals.count_knock_on_delays(make_flights_df(spark, flights)),
        [("A", 1, 1, 0, 0), ("B", 2, 1, 1, 15)],
    )


def test_carrier_punctuality(spark):
    flights = [
        flight(arr_delay=1),
        flight(carrier=" qq", arr_delay=1, dep_delay=1),
        flight(arr_delay=None),
    ]
    flights += [flight(carrier="ZZ", flight_year=2006, cancelled=1)]
    carriers_df = make_df(
        spark, CARRIER_SCHEMA, [(1, "QQ", "Old"), (2, "Qq ", " Quick Air ")]
    )
    assert_rows(
        punctuality.carrier_punctuality(make_flights_df(spark, flights), carriers_df),
        [
            ("qq", 2005, "QUICK AIR", 3, 0.6667, 0.3333, 0.0),
            ("zz", 2006, "UNKNOWN", 1, 0.0, 0.0, 1.0),
        ],
    )


def test_top_delay_routes(spark):
    delays = [
        ("BBB", 10),
        ("BBB", 5),
        ("BBB", -60),
        ("DDD", 15),
        ("CCC", 40),
        ("EEE", None),
    ]
    flights_df = make_flights_df(
        spark, [flight(dest=dest, arr_delay=delay) for dest, delay in delays]
    )
    airports_df = make_df(
        spark, AIRPORT_SCHEMA, [(1, "AAA", "Alpha, North"), (2, "CCC", "Gamma")]
    )
    assert_rows(
        punctuality.top_delay_routes(flights_df, airports_df, count=2),
        [
            (2005, 1, "AAA", "CCC", "Alpha North", "Gamma", 1, 40),
            (2005, 2, "AAA", "BBB", "Alpha North", "", 2, 15),
        ],
    )


def test_top_courses_by_district(spark):
    rows = [
        *[("1", "art", "N")] * 3,
        ("1", "law", "N"),
        ("2", "law", "N"),
        ("2", "zoo", "N"),
        ("", "zoo", "N"),
    ]
    top_courses_df = enrolments.top_courses_by_district(
        make_df(spark, ENROLMENT_SCHEMA, [*rows, ("3", "zoo", "")]), count=2
    )
    assert_rows(
        top_courses_df,
        [("N", 1, "law", 2, 2), ("N", 2, "art", 1, 3), ("", 1, "zoo", 1, 1)],
    )


def test_related_courses(spark):
    courses_by_uid = {
        "1": ["a", "c", "c"],
        "2": ["a", "c"],
        "3": ["a", "b", "c", ""],
        "4": ["d"],
        "": ["a", "d"],
    }
    rows = [
        (uid, course, "N")
        for uid, courses in courses_by_uid.items()
        for course in courses
    ]
    related_df = enrolments.related_courses(
        make_df(spark, ENROLMENT_SCHEMA, rows), count=1
    )
    assert_rows(related_df, [("a", 1, "c", 3), ("b", 1, "a", 1), ("c", 1, "a", 3)])


def test_unmatched_codes(spark):
    flights_df = make_flights_df(
        spark, [flight(), flight(origin="BBB", dest=" aaa", carrier="AAA")]
    )
    airports_df = make_df(spark, AIRPORT_SCHEMA, [(1, "AAA", "Alpha")])
    carriers_df = make_df(spark, CARRIER_SCHEMA, [(1, "QQ", "Quick")])
    assert_rows(
        lookups.find_unmatched_codes(flights_df, airports_df, carriers_df),
        [
            ("airports", "BBB", 2, None),
            ("airports", " aaa", 1, "AAA"),
            ("carriers", "AAA", 1, None),
        ],
    )


def test_flight_time_keys(spark, tmp_path):
    write_table(
        tmp_path,
        "flights",
        FLIGHT_TABLE_SCHEMA,
        numbered_flights([flight(dep_time=2400, arr_time=5)]),
    )
    assert_rows(
        flight_plans.flight_time_keys(spark, str(tmp_path)),
        [
            (
                1,
                "03/07/2005",
                "2400",
                "0900",
                "0005",
                "1100",
                "200503072400",
                "200503070005",
                6,
            )
        ],
    )


def test_union_distinct(spark, tmp_path):
    code_distance_pairs = [
        ("A", 100),
        ("A", 100),
        ("A", None),
        ("B", 100),
        ("C", 100),
        (None, 100),
    ]
    flights = [
        flight(cancellation_code=code, distance=distance)
        for code, distance in code_distance_pairs
    ]
    write_table(tmp_path, "flights", FLIGHT_TABLE_SCHEMA, numbered_flights(flights))
    expected = [(2005, "A", 100, 2), (2005, "A", None, 1), (2005, "B", 100, 2)]
    assert_rows(dataflow.union_distinct(spark, str(tmp_path)), expected)
