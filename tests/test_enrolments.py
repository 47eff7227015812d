"""Tests for the file-based enrolment jobs. All learner data is synthetic."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from layover.jobs import enrolments as jobs
from layover.sources.enrolments import daily_extract_folders
from layover.sources.tables import open_table
from tests.builders import read_output_lines, write_files
from tests.comparison import assert_rows
from tests.failures import InjectedFailure, stopping_before_commit


def enrolment(uid, date="2017-10-01"):
    return f"{uid},nick,1990-01-01,f,North,,71,64,{date}"


@pytest.fixture
def table():
    return f"enrolments_{uuid.uuid4().hex}"


def test_user_course_count_only_counts_lines_with_nine_fields(spark, tmp_path, out):
    lines = [
        enrolment("1"),
        enrolment("1") + ",,",
        enrolment("1", ""),
        enrolment("a b"),
        "1,2,3",
    ]
    jobs.user_course_count(spark, write_files(tmp_path / "in", {"a.csv": lines}), out)
    assert sorted(read_output_lines(out)) == ["1\t2", "a b\t1"]


def test_overwrite_load_is_atomic_and_idempotent(spark, tmp_path, table):
    first_path = write_files(tmp_path / "first", {"a.csv": [enrolment("old")]})
    second_path = write_files(tmp_path / "second", {"a.csv": [enrolment("new")] * 2})
    location = str(tmp_path / "ta ble")
    jobs.enrolment_load_overwrite(spark, table, first_path, location)
    with stopping_before_commit(), pytest.raises(InjectedFailure):
        jobs.enrolment_load_overwrite(spark, table, second_path, location)
    assert_rows(spark.table(table).select("uid"), [("old",)])
    for _ in range(2):
        jobs.enrolment_load_overwrite(spark, table, second_path, location)
        assert_rows(spark.table(table).select("uid"), [("new",)] * 2)


def test_overwrite_load_rejects_table_at_another_location(spark, tmp_path, out, table):
    input_path = write_files(tmp_path / "in", {"a.csv": [enrolment("1")]})
    jobs.enrolment_external_table(spark, table, input_path)
    with pytest.raises(ValueError, match="not kept under"):
        jobs.enrolment_load_overwrite(spark, table, input_path, out)


def test_daily_extract_overwrites_only_affected_date_partitions(spark, tmp_path, out):
    lines = [
        enrolment("1"),
        enrolment('2"', "2017-10-02"),
        enrolment("3", "2017-02-30"),
        "short",
    ]
    quarantine_path = str(tmp_path / "quarantine")
    jobs.enrolment_daily_extract(
        spark, write_files(tmp_path / "first", {"a.csv": lines}), out, quarantine_path
    )
    assert_rows(
        open_table(spark, quarantine_path),
        [("a.csv", lines[2], "bad_date"), ("a.csv", "short", "wrong_width")],
    )
    assert not any(
        b"nick" in part_file.read_bytes() for part_file in Path(out).rglob("part-*")
    )
    paths_before = daily_extract_folders(spark, out)

    second_path = write_files(tmp_path / "second", {"a.csv": [enrolment("")]})
    assert_rows(
        jobs.enrolment_daily_extract(spark, second_path, out, quarantine_path).select(
            "uid"
        ),
        [(None,), ('2"',)],
    )
    paths_after = daily_extract_folders(spark, out)
    assert paths_after["2017-10-02"] == paths_before["2017-10-02"]
    assert {day: read_output_lines(path) for day, path in paths_after.items()} == {
        "2017-10-01": ['"2017-10-01","","71","64",2017,10,1'],
        "2017-10-02": ['"2017-10-02","2""","71","64",2017,10,2'],
    }
