"""Check that flight reports on raw CSV files match the equivalent SQL on the flights table."""

from __future__ import annotations

import pytest

from layover.jobs import feeds, reports
from layover.plans import flights
from layover.schemas import FLIGHT_SCHEMA
from tests.builders import flight_line, write_files
from tests.comparison import assert_rows, sql_rows


@pytest.fixture(scope="module")
def flight_files(tmp_path_factory, standard_tables):
    rows = sql_rows(
        f"SELECT {', '.join(FLIGHT_SCHEMA)} FROM flights ORDER BY record_id",
        standard_tables,
    )
    lines = [flight_line(**dict(zip(FLIGHT_SCHEMA, row))) for row in rows]
    midpoint = len(lines) // 2
    return write_files(
        tmp_path_factory.mktemp("flights"),
        {"a.csv": lines[:midpoint], "b.csv": lines[midpoint:]},
    )


def test_percentiles_treat_null_delay_as_zero(spark, tmp_path, out):
    lines = [flight_line(arr_delay=delay) for delay in (-5, None, 40)]
    percentiles_df = reports.delay_percentiles(
        spark, write_files(tmp_path / "in", {"a.csv": lines}), out
    )
    assert_rows(percentiles_df, [("BBB", 3, 0, 40, 40)])


def test_correction_preview_compares_only_latest_versions_of_existing_flights(
    spark, tmp_path, out
):
    history_lines = [
        flight_line(distance=1),
        flight_line(),
        flight_line(flight_num=None),
    ]
    incoming_lines = [
        flight_line(distance=2),
        flight_line(arr_delay=9, taxi_in=4, tail_num=None),
        flight_line(flight_num=None, arr_delay=None),
        flight_line(flight_num="new", distance=3),
    ]
    preview_df = feeds.correction_preview(
        spark,
        write_files(tmp_path / "delivery", {"a.csv": incoming_lines}),
        write_files(tmp_path / "history", {"a.csv": history_lines}),
        out,
    )
    expected = [
        ("arr_delay", 0, 1, 0, 1),
        ("taxi_in", 1, 0, 1, 0),
        ("tail_num", 1, 0, 0, 1),
    ]
    assert_rows(preview_df.filter("unchanged <> 2"), expected)
