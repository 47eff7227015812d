"""Parquet tables sorted by key, enabling data skipping for lookups and range scans."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.operators.ordering import ROW, SLICE, sort_by_range, with_row_number
from layover.workspace import materialize

MAX_KEY_RANGES = 32


def write_sorted(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write range-partitioned files sorted by key. Duplicate keys are preserved."""
    sort_by_range(df, order_by).write.parquet(path)


def scan_from(
    spark: SparkSession, path: str, key: str, start: object = None
) -> DataFrame:
    """Read rows from the ``start`` key onward, adding an ``entry_number`` in storage order.

    Row numbers are derived from each row's index within its file, which avoids another sort.
    """
    position_columns = {
        SLICE: F.col("_metadata.file_name"),
        ROW: F.col("_metadata.row_index"),
    }
    rows = spark.read.parquet(path).withColumns(position_columns)
    if start is not None:
        rows = rows.filter(F.col(key) >= start)
    return with_row_number(rows, "entry_number")


def _build_key_range_filter(lookup_keys: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that covers all lookup keys with a bounded number of narrow ranges."""
    partitions = lookup_keys.repartitionByRange(MAX_KEY_RANGES, key).groupBy(
        F.spark_partition_id()
    )
    ranges = [
        F.col(key).between(low, high)
        for _, low, high in partitions.agg(F.min(key), F.max(key)).collect()
    ]
    return functools.reduce(operator.or_, ranges, F.lit(False))


def look_up(
    spark: SparkSession,
    path: str,
    keys: DataFrame,
    order_by: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the first row, according to ``order_by``, for each requested key found in the table.

    ``keys`` must have one column, with the same name as the table's key. The result contains the key
    and ``columns`` (all by default). Other columns and row groups outside the key ranges are pruned.
    """
    (key,) = keys.columns
    lookup_keys = materialize(keys.dropna().distinct())
    matched = (
        spark.read.parquet(path)
        .filter(_build_key_range_filter(lookup_keys, key))
        .join(lookup_keys, key, "left_semi")
    )
    value_columns = [name for name in columns or matched.columns if name != key]
    return (
        matched.groupBy(key)
        .agg(F.min_by(F.struct(*value_columns), order_by).alias("entry"))
        .select(key, "entry.*")
    )
