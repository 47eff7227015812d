"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from layover.jobs import feeds
from layover.operators import counting, flights, lookups, punctuality, relational
from layover.plans import classifiers, enrolments, storage
from layover.plans.tables import load_flights, load_lines, table_path
from layover.sources.flights import read_flights
from layover.sources.masters import read_airports, read_carriers
from layover.sources.offsets import read_lines_with_offsets
from layover.sources.sequence_files import read_delay_sequence, write_delay_sequence
from tests.builders import flight_line, write_files
from tests.comparison import get_query_plan


def count_shuffles(df):
    return len(re.findall(r"\(\d+\) Exchange", get_query_plan(df)))


@pytest.fixture
def history(spark, standard_tables):
    return load_flights(spark, standard_tables)


def test_monthly_report_reads_five_columns_and_shuffles_once(history):
    report = punctuality.monthly_punctuality(history)
    read_schema = (
        "flight_month:int,arr_delay:int,dep_delay:int,cancelled:int,diverted:int"
    )
    assert f"ReadSchema: struct<{read_schema}>" in get_query_plan(report)
    assert count_shuffles(report) == 1


def test_delay_filter_is_pushed_down_to_scan(history):
    pushed_filter = (
        "Or(GreaterThanOrEqual(dep_delay,15),GreaterThanOrEqual(arr_delay,15))"
    )
    assert pushed_filter in get_query_plan(flights.delayed_flights(history, 15))


def test_range_scan_pushes_down_filter_without_shuffle(spark, standard_tables):
    df = storage.key_range_scan(spark, standard_tables)
    assert "GreaterThanOrEqual(day_key,20080101)" in get_query_plan(df)
    assert count_shuffles(df) == 0


def test_dimension_tables_are_broadcast_only_below_threshold(
    spark, standard_tables, history, configure
):
    airports = read_airports(spark, table_path(standard_tables, "airports"))
    carriers = read_carriers(spark, table_path(standard_tables, "carriers"))
    assert "SortMergeJoin" not in get_query_plan(
        lookups.join_dimensions(history, airports, carriers)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 10)
    assert "Broadcast" not in get_query_plan(
        lookups.join_dimensions(history, airports, carriers)
    )


def test_csv_dimension_tables_are_broadcast(spark, tmp_path, history):
    lines = [f'"C{i}","An airline with a name of ordinary length"' for i in range(2000)]
    carriers = read_carriers(spark, write_files(tmp_path, {"carriers.csv": lines}))
    assert "SortMergeJoin" not in get_query_plan(
        lookups.join_carrier(history, carriers)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, standard_tables, history):
    top_n = relational.top_n_by_sum(history, "tail_num", "arr_delay", 5)
    assert "TakeOrderedAndProject" in get_query_plan(top_n)
    assert "5, Partial" in get_query_plan(
        enrolments.top_courses_by_district(spark, standard_tables)
    )


def test_csv_lines_are_parsed_once_in_the_jvm(spark, tmp_path):
    plan = get_query_plan(
        read_flights(spark, write_files(tmp_path, {"a.csv": [flight_line()]}))
    )
    assert plan.count("from_csv(") == 1 and "Python" not in plan


def test_reading_line_offsets_does_not_shuffle(spark, tmp_path):
    assert (
        count_shuffles(
            read_lines_with_offsets(spark, write_files(tmp_path, {"a.txt": ["a"]}))
        )
        == 0
    )


def test_hadoop_formats_are_read_and_written_in_the_jvm(
    spark, history, tmp_path, out, monkeypatch
):
    monkeypatch.delattr("pyspark.core.rdd._wrap_function")
    write_delay_sequence(history, history.record_id, out)
    lines = read_lines_with_offsets(
        spark, write_files(tmp_path / "in", {"a.txt": ["a"]}), keep_mark=False
    )
    for df in (read_delay_sequence(spark, out), lines):
        assert "PythonRDD" not in df._jdf.queryExecution().toRdd().toDebugString()
        assert "EvalPython" not in get_query_plan(df)


def test_key_lookup_prunes_unused_columns(spark, standard_tables):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(record_id.*)>",
        get_query_plan(storage.key_lookup(spark, standard_tables)),
    )
    assert len(read_schema.split(",")) == 7


def test_key_filter_is_pushed_below_aggregation(spark, standard_tables):
    counts = counting.line_count(load_lines(spark, standard_tables, "text_lines"))
    plan = get_query_plan(counting.filter_alnum_keys(counts))
    assert plan.index("RLIKE") < plan.index("partial_count")


def test_flight_classification_does_not_shuffle(spark, standard_tables):
    assert count_shuffles(classifiers.flight_delay_bayes(spark, standard_tables)) == 0


def test_flight_history_shuffles_full_records_only_once(
    spark, tmp_path, out, monkeypatch
):
    written_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs[path.rpartition("/")[2]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    input_path = write_files(tmp_path / "in", {"a.csv": [flight_line()]})
    feeds.store_flight_history(spark, input_path, out)
    feeds.flight_corrections_merge(spark, input_path, out, str(tmp_path / "quarantine"))
    assert count_shuffles(written_dfs["full"]) == 1
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(written_dfs["changes"])
    )
    assert sum("tail_num" in schema for schema in read_schemas) == 1
