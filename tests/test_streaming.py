"""Check that streams restarted mid-batch or between batches match an uninterrupted run."""

from __future__ import annotations

import datetime
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from layover.operators.punctuality import monthly_punctuality
from layover.schemas import FLIGHT_TABLE_SCHEMA
from layover.sources.flights import read_flights
from layover.sources.keyed_table import CHANGES
from layover.sources.versions import VersionStore
from layover.streaming import counts, flights, running
from layover.streaming.running import PROGRESS_FOLDER, TriggerConfig
from tests.builders import (
    flight,
    flight_line,
    numbered_flights,
    write_files,
    write_table,
)
from tests.comparison import assert_rows
from tests.failures import stopping_before_commit

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
FLIGHT_DAY = datetime.datetime(2005, 3, 7)


@pytest.fixture
def inbox(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return write_files(tmp_path / "inbox", {})


def write_input_file(inbox, name, lines, days_later=1.0):
    write_files(Path(inbox), {name: lines})
    received_at = FLIGHT_DAY.replace(tzinfo=datetime.UTC) + datetime.timedelta(
        days_later
    )
    os.utime(Path(inbox, name), (received_at.timestamp(),) * 2)


def fail_before_batch_commit(job, *job_args, after=0):
    with stopping_before_commit(after), pytest.raises(StreamingQueryException):
        job(*job_args)


def remove_last_commit(output_dir):
    """Simulate a crash after a batch's output is written but before its checkpoint commit."""
    commits_dir = Path(output_dir, PROGRESS_FOLDER, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_streaming_monthly_punctuality_matches_batch_result(spark, inbox, out):
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH)
    write_input_file(
        inbox, "a.csv", ["Year", flight_line(arr_delay=5), flight_line(arr_delay=" 7")]
    )
    assert_rows(
        flights.stream_monthly_punctuality(*job_args).select("arr_delayed_share"),
        [(0.5,)],
    )
    write_input_file(
        inbox, "b.csv", [flight_line(), flight_line(flight_month=4, cancelled=1)], 2
    )
    fail_before_batch_commit(flights.stream_monthly_punctuality, *job_args)
    flights.stream_monthly_punctuality(*job_args)
    remove_last_commit(out)
    write_input_file(inbox, "years-late.csv", [flight_line(dep_delay=1)], -900)
    expected = monthly_punctuality(read_flights(spark, inbox)).collect()
    assert_rows(flights.stream_monthly_punctuality(*job_args), expected)


def test_each_flight_is_routed_exactly_once(spark, inbox, out):
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH)
    write_input_file(
        inbox, "a.csv", [flight_line(arr_delay=None), flight_line(arr_delay=3)]
    )
    flights.stream_route_by_status(*job_args)
    remove_last_commit(out)
    write_input_file(
        inbox,
        "b.csv",
        [flight_line(arr_delay=3), flight_line(arr_delay=1, dep_delay=1)],
        2,
    )
    expected = [
        ("OnTimeDepOnTimeArr", 0),
        ("DelayedDepDelayedArr", 1),
        *[("OnTimeDepDelayedArr", 3)] * 2,
    ]
    assert_rows(
        flights.stream_route_by_status(*job_args).select("status", "arr_delay"),
        expected,
    )


def test_duplicate_lines_get_unique_ids_in_file_order(spark, inbox, out, tiny_splits):
    for name in ("a.csv", "b.csv"):
        write_input_file(
            inbox, name, [flight_line(origin=name, arr_delay=i // 2) for i in range(20)]
        )
    records = sorted(
        flights.stream_route_by_status(spark, inbox, out)
        .select("record_id", "arr_delay")
        .collect()
    )
    assert len(dict(records)) == 40
    assert [delay for _, delay in records] == [i // 2 for i in range(20)] * 2


def test_stream_started_on_empty_input_never_reads_parquet_as_text(spark, inbox, out):
    inferred_df, parquet_df = (
        running.stream_flights(spark, inbox, TriggerConfig(parquet=is_parquet))
        for is_parquet in (False, True)
    )
    write_table(Path(inbox), "late", FLIGHT_TABLE_SCHEMA, numbered_flights([flight()]))
    with pytest.raises(StreamingQueryException, match="Parquet file lies among"):
        running.run(
            inferred_df.writeStream.format("noop"), f"{out}/guessed", TriggerConfig()
        )
    running.run(
        parquet_df.writeStream.option("path", f"{out}/rows"),
        f"{out}/declared",
        TriggerConfig(),
    )
    assert spark.read.parquet(f"{out}/rows").count() == 1


def test_upsert_counts_out_of_order_version_without_overwriting_latest(
    spark, inbox, out
):
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH)
    write_input_file(
        inbox,
        "new.csv",
        [flight_line(arr_delay=1), flight_line(arr_delay=2), "junk", "Year"],
        5,
    )
    flights.stream_flight_upsert(*job_args)
    write_input_file(
        inbox,
        "old.csv",
        [flight_line(flight_num=None), flight_line(arr_delay=3), ""],
        1,
    )
    fail_before_batch_commit(flights.stream_flight_upsert, *job_args, after=1)
    flights.stream_flight_upsert(*job_args)
    remove_last_commit(out)
    result_df = flights.stream_flight_upsert(*job_args)
    assert_rows(
        result_df.select("flight_num", "arr_delay", "version_count"),
        [("10", 2, 3), (None, 0, 1)],
    )
    rejected_df = spark.read.parquet(
        *VersionStore(spark, f"{out}/rejected").complete().values()
    )
    assert_rows(
        rejected_df.select("file_name", "line"), [("new.csv", "junk"), ("old.csv", "")]
    )


def test_latest_arrivals_ignore_file_order_and_publish_only_changes(spark, inbox, out):
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH)
    initial_lines = [
        flight_line(arr_time=2300, arr_delay=23),
        flight_line(arr_time=None, arr_delay=1),
    ]
    write_input_file(
        inbox, "a.csv", [*initial_lines, flight_line(dest="CCC", arr_delay=7)]
    )
    write_input_file(
        inbox,
        "b.csv",
        [flight_line(arr_time=900, arr_delay=9), flight_line(arr_time=2400)],
        2,
    )
    fail_before_batch_commit(flights.stream_latest_delayed_arrivals, *job_args, after=1)
    flights.stream_latest_delayed_arrivals(*job_args)
    remove_last_commit(out)
    latest_df = flights.stream_latest_delayed_arrivals(*job_args).drop(
        "last_record_id", "prev_record_id"
    )
    assert_rows(latest_df, [("BBB", 3, 23, 9), ("CCC", 1, 7, None)])
    changes_df = spark.read.parquet(f"{VersionStore(spark, out).latest()}/{CHANGES}")
    assert_rows(changes_df.select("dest"), [("BBB",)])


def test_top_words_are_ranked_by_cumulative_count(spark, inbox, out):
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH, 2)
    write_input_file(inbox, "0.txt", ["a a a", "b b b", "slow slow"], 0)
    assert_rows(counts.stream_top_words(*job_args), [(1, "a", 3), (2, "b", 3)])
    write_input_file(inbox, "1.txt", ["c c c", "d d d", "slow slow"], 1)
    fail_before_batch_commit(counts.stream_top_words, *job_args)
    counts.stream_top_words(*job_args)
    remove_last_commit(out)
    write_input_file(inbox, "2.txt", ["", "slow"], 2)
    assert_rows(counts.stream_top_words(*job_args), [(1, "slow", 5), (2, "a", 3)])


def test_enrolments_are_deduplicated_within_and_across_batches(spark, inbox, out):
    # These learners are synthetic test data.
    ann = "1,ann,,,,,t,c,day"
    ann_duplicate = "1,renamed,,,,,t,c,day,,"
    bob = "2,bob,,,,,t,c,day"
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH)
    write_input_file(inbox, "a.csv", [ann, ann, "1,ann,,,,,t,,day"])
    counts.stream_enrolment_counts(*job_args)
    write_input_file(inbox, "b.csv", [ann_duplicate, bob], 2)
    fail_before_batch_commit(counts.stream_enrolment_counts, *job_args)
    counts.stream_enrolment_counts(*job_args)
    remove_last_commit(out)
    write_input_file(inbox, "c.csv", [bob], 3)
    assert_rows(
        counts.stream_enrolment_counts(*job_args), [("c", "day", 2), ("", "day", 1)]
    )


def test_alert_is_emitted_once_when_matching_record_arrives(spark, inbox, out):
    job_args = (spark, inbox, out, ONE_FILE_PER_BATCH)
    evening = flight_line(
        flight_num="1", dep_time=2200, dep_delay=780, arr_time=2340, arr_delay=10
    )
    overnight = flight_line(
        flight_num="2", dep_time=2230, dep_delay=810, arr_time=15, arr_delay=40
    )
    stale = flight_line(
        flight_num="3", dep_time=2200, dep_delay=780, arr_time=2345, arr_delay=5
    )
    write_input_file(inbox, "a.csv", [overnight, overnight, flight_line(arr_time=2350)])
    write_input_file(inbox, "b.csv", [stale], days_later=3.5)
    assert flights.stream_delay_alerts(*job_args).isEmpty()
    quarantined_df = spark.read.parquet(
        *VersionStore(spark, f"{out}/too_late").complete().values()
    )
    assert_rows(quarantined_df.select("line"), [(stale,)])

    write_input_file(inbox, "c.csv", [evening], days_later=2.5)
    fail_before_batch_commit(flights.stream_delay_alerts, *job_args, after=1)
    write_input_file(inbox, "d.csv", [evening, overnight], days_later=2.6)
    arrived_at = FLIGHT_DAY + datetime.timedelta(days=1, minutes=15)
    expected_alert = (
        "BBB",
        arrived_at,
        "2005-03-07 QQ 2 AAA",
        "2005-03-07 QQ 1 AAA",
        40,
    )
    assert_rows(flights.stream_delay_alerts(*job_args), [expected_alert])


def test_flight_delayed_past_midnight_arrives_next_day(spark, inbox, out):
    delayed = flight_line(
        flight_num="1", sched_dep_time=2330, dep_time=20, arr_time=130, arr_delay=50
    )
    overnight = flight_line(
        flight_num="2", sched_dep_time=2300, dep_time=2310, arr_time=110, arr_delay=9
    )
    previous_night = flight_line(
        flight_num="3", sched_dep_time=5, dep_time=15, arr_time=120, arr_delay=9
    )
    write_input_file(inbox, "a.csv", [delayed, overnight, previous_night])
    arrived_at = FLIGHT_DAY + datetime.timedelta(days=1, minutes=90)
    expected_alert = (
        "BBB",
        arrived_at,
        "2005-03-07 QQ 1 AAA",
        "2005-03-07 QQ 2 AAA",
        50,
    )
    assert_rows(flights.stream_delay_alerts(spark, inbox, out), [expected_alert])


def test_alert_state_is_bounded_and_late_file_is_quarantined(spark, inbox, out):
    for day in range(0, 20, 2):
        write_input_file(
            inbox,
            f"{day}.csv",
            [flight_line(day_of_month=7 + day, arr_delay=5)],
            day + 0.6,
        )
    assert flights.stream_delay_alerts(
        spark, inbox, out, ONE_FILE_PER_BATCH, lateness_days=1
    ).isEmpty()
    assert list(VersionStore(spark, f"{out}/arrivals").complete()) == [6, 7, 8, 9]
    assert not Path(out, "alerts").exists() and not Path(out, "too_late").exists()

    write_input_file(
        inbox, "held-up.csv", [flight_line(flight_num="2", arr_delay=5)], 0.6
    )
    assert flights.stream_delay_alerts(
        spark, inbox, out, ONE_FILE_PER_BATCH, lateness_days=1
    ).isEmpty()
    quarantined_df = spark.read.parquet(VersionStore(spark, f"{out}/too_late").latest())
    assert_rows(quarantined_df.select("file_name"), [("held-up.csv",)])


def test_alerts_match_brute_force_pairwise_comparison(spark, inbox, out):
    rng = random.Random(8)
    arrivals = [
        (rng.choice("HHX"), rng.randrange(600, 1400, 5), str(rng.randrange(4)))
        for _ in range(90)
    ]
    lines = [
        flight_line(
            dest=airport,
            arr_time=minute // 60 * 100 + minute % 60,
            elapsed=minute - 545,
            flight_num=flight_num,
            arr_delay=1,
        )
        for airport, minute, flight_num in arrivals
    ]
    for file_index in range(3):
        write_input_file(inbox, f"{file_index}.csv", lines[file_index::3])
    expected = {
        (airport, FLIGHT_DAY + datetime.timedelta(minutes=minute))
        for airport, minute, flight_num in arrivals
        for other_airport, other_minute, other_flight_num in arrivals
        if airport == other_airport
        and flight_num != other_flight_num
        and 0 <= minute - other_minute <= 15
    }
    alerts_df = flights.stream_delay_alerts(
        spark, inbox, out, ONE_FILE_PER_BATCH, gap_minutes=15
    )
    assert_rows(alerts_df.select("airport", "arrived_at"), list(expected))


@pytest.mark.parametrize(
    "job",
    [
        flights.stream_monthly_punctuality,
        flights.stream_route_by_status,
        flights.stream_flight_upsert,
        flights.stream_latest_delayed_arrivals,
        flights.stream_delay_alerts,
        counts.stream_top_words,
        counts.stream_enrolment_counts,
    ],
)
def test_empty_input_returns_empty_result(spark, inbox, out, job):
    assert job(spark, inbox, out).collect() == []


def test_follow_mode_processes_files_added_after_start(spark, inbox, tmp_path, out):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            counts.stream_top_words,
            spark,
            inbox,
            out,
            TriggerConfig(follow=True, poll_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            Path(write_files(tmp_path, {"late.txt": ["word"]}), "late.txt").rename(
                f"{inbox}/late.txt"
            )
            while not VersionStore(spark, out).has(0):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [(1, "word", 1)])
