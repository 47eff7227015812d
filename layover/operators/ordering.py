"""Skew-resistant row numbers, prefix sums and lag values over ordered rows.

A window partitioned by airport sends all of a hub's rows to one task. When that would happen, the
sorted rows are instead split into *slices* at arbitrary boundaries. Each slice is processed
independently, and a one-row summary (its size, sum or last row) is propagated to later slices.

A *sliced* DataFrame has two extra columns: ``SLICE`` orders the slices and ``ROW`` orders the rows
within each slice. The blocks of a text file and the files of a sorted table are already slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.workspace import checkpoint_eagerly, shuffle_partitions, materialize

SLICE, ROW = "_slice", "_row"
# A slice used as a window partition has at most 2**16 rows.
SLICE_BITS = 16
# Use a plain window if its largest partition is at most this multiple of the mean partition size.
TOLERATED_SKEW = 2
# Part files have five-digit numbers. Above this limit, file name order would not match sort order.
MOST_RANGES = 100_000


def sort_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and sort each partition. End ``order`` with a unique column so that
    a hot key can be split across as many partitions as needed."""
    if shuffle_partitions(df.sparkSession) > MOST_RANGES:
        return df.repartitionByRange(MOST_RANGES, *order).sortWithinPartitions(*order)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def slice_by_partition(sorted_df: DataFrame) -> DataFrame:
    """Treat each partition of a range-sorted DataFrame as one slice.

    Checkpointing keeps the slice boundaries stable across task retries.
    """
    slice_cols = {SLICE: F.spark_partition_id(), ROW: F.monotonically_increasing_id()}
    return checkpoint_eagerly(sorted_df.withColumns(slice_cols))


def _sort_into_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    sliced_df = slice_by_partition(sort_by_range(df, order))
    return sliced_df.withColumn(SLICE, F.shiftright(ROW, SLICE_BITS))


def spreads_evenly(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether hash partitioning by ``keys`` stays within the skew tolerance.

    The check shuffles only partition counts.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_sizes = df.groupBy(F.pmod(F.hash(*keys), num_partitions)).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return not total_rows or max_rows <= max(
        TOLERATED_SKEW * total_rows / num_partitions, 2**SLICE_BITS
    )


def _exclusive_prefix_sum(
    value: Column | str, within: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_row_number(sliced_df: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``ROW`` must be consecutive within each slice."""
    slice_stats = sliced_df.groupBy(SLICE).agg(
        F.count("*").alias("_size"), F.min(ROW).alias("_first")
    )
    offset = _exclusive_prefix_sum("_size", [], [SLICE]) - F.col("_first") + 1
    slice_offsets = materialize(slice_stats.select(SLICE, offset.alias("_shift")))
    return (
        sliced_df.join(slice_offsets, SLICE)
        .select((F.col(ROW) + F.col("_shift")).alias(name), "*")
        .drop(SLICE, ROW, "_shift")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, within: Sequence[str], order: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the sum of the integer ``value`` over the preceding rows in the same group."""
    value = value.cast("long")
    if spreads_evenly(df, within):
        return df.withColumn(name, _exclusive_prefix_sum(value, within, order))
    sliced_df = _sort_into_slices(df, [*within, *order]).withColumn(
        "_group", F.struct(*within)
    )
    keys = ["_group", SLICE]
    slice_totals = sliced_df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    slice_offsets = slice_totals.select(
        *keys, _exclusive_prefix_sum("_total", ["_group"], [SLICE]).alias("_carry")
    )
    return (
        sliced_df.withColumn("_in_slice", _exclusive_prefix_sum(value, keys, [ROW]))
        .join(slice_offsets, keys)
        .select(*df.columns, (F.col("_carry") + F.col("_in_slice")).alias(name))
    )


def with_previous(
    df: DataFrame, within: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, or null for a group's first row."""
    values = F.struct(*columns)
    if spreads_evenly(df, within):
        window = Window.partitionBy(*within).orderBy(*order)
        return df.withColumn("previous", F.lag(values).over(window))
    sliced_df = _sort_into_slices(df, [*within, *order])
    group_key = F.struct(*within)
    record = F.struct(group_key.alias("group"), values.alias("values"))
    boundary_records = (
        sliced_df.groupBy(SLICE)
        .agg(F.max_by(record, ROW).alias("_last"))
        .select(SLICE, F.lag("_last").over(Window.orderBy(SLICE)).alias("_handover"))
    )
    previous = F.coalesce("_in_slice", "_handover")
    return (
        sliced_df.withColumn(
            "_in_slice", F.lag(record).over(Window.partitionBy(SLICE).orderBy(ROW))
        )
        .join(boundary_records, SLICE)
        .select(
            *df.columns,
            F.when(previous["group"] == group_key, previous["values"]).alias(
                "previous"
            ),
        )
    )
