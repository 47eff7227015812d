"""Check that sliced ordering matches a plain window function and is used for skewed keys."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from layover.operators import ordering
from tests.builders import make_df
from tests.comparison import assert_rows

LAYOUT = {"key": "string", "step": "int", "value": "int"}


@pytest.fixture
def always_sliced(monkeypatch, configure):
    monkeypatch.setattr(ordering, "SLICE_BITS", 3)
    monkeypatch.setattr(ordering, "TOLERATED_SKEW", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {None: 20, "a": 1, "hot": 300, "z": 9}
    return [
        [(key, step, rng.choice([None, -2, 5])) for step in range(size)]
        for key, size in sizes.items()
    ]


def make_shuffled_df(spark, groups):
    rows = list(itertools.chain(*groups))
    return make_df(spark, LAYOUT, random.Random(2).sample(rows, len(rows)))


def test_with_previous_lags_across_slice_boundaries(spark, always_sliced, groups):
    result = ordering.with_previous(
        make_shuffled_df(spark, groups), ["key"], ["step"], ["step", "value"]
    )
    expected = [
        (*row, *previous[1:])
        for group in groups
        for previous, row in zip([(None,) * 3, *group], group)
    ]
    assert_rows(result.select(*LAYOUT, "previous.*"), expected)


def test_prefix_sum_accumulates_across_slice_boundaries(spark, always_sliced, groups):
    df = make_shuffled_df(spark, groups)
    result = ordering.with_exclusive_prefix_sum(
        df, ["key"], ["step"], "before", F.col("value")
    )
    expected = [
        (*row, sum(value or 0 for *_, value in group[:index]))
        for group in groups
        for index, row in enumerate(group)
    ]
    assert_rows(result, expected)


def test_hot_key_spans_multiple_slices_with_consecutive_row_numbers(
    spark, always_sliced, groups
):
    sliced_df = ordering.slice_by_partition(
        ordering.sort_by_range(make_shuffled_df(spark, groups), ["key", "step"])
    )
    assert (
        sliced_df.filter("key = 'hot'").select(ordering.SLICE).distinct().count() >= 6
    )
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(itertools.chain(*groups), start=1)
    ]
    assert_rows(ordering.with_row_number(sliced_df, "place"), expected)


def test_range_sort_caps_partition_count_to_keep_file_names_sortable(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "MOST_RANGES", 3)
    sorted_df = ordering.sort_by_range(spark.range(100), [F.desc("id")])
    assert sorted_df.rdd.getNumPartitions() == 3
    assert [row.id for row in sorted_df.collect()] == list(range(99, -1, -1))


def test_detects_skew_when_one_key_has_a_third_of_rows(spark):
    df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assert ordering.spreads_evenly(df, ["id"])
    assert not ordering.spreads_evenly(df, ["key"])
