"""Jobs that build and query tables sorted by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.schemas import parse_schema
from layover.sources import sorted_table
from layover.sources.delimited import read_relation
from layover.sources.text import read_lines
from layover.workspace import materialize


def sorted_key_table(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    key: str,
    tie_break: str = "record_id",
    layout: str = "",
) -> None:
    """Write a relation sorted by key, dropping rows with null keys and keeping duplicate keys."""
    df = read_relation(spark, input_path, parse_schema(layout))
    sorted_table.write_sorted(
        df.filter(F.col(key).isNotNull()), table_path, [key, tie_break]
    )


def key_lookup(
    spark: SparkSession,
    table_path: str,
    keys_path: str,
    output_path: str,
    key: str,
    tie_break: str = "record_id",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Look up the keys in a text file, one per line, and write the first matching record for each."""
    key_type = spark.read.parquet(table_path).schema[key].dataType
    keys = read_lines(spark, keys_path).select(
        F.col("line").try_cast(key_type).alias(key)
    )
    return materialize(
        sorted_table.look_up(spark, table_path, keys, tie_break, columns), output_path
    )


def key_range_scan(
    spark: SparkSession, table_path: str, output_path: str, key: str, start: str
) -> DataFrame:
    """Write the stored records from a start key onward, numbered in key order."""
    return materialize(
        sorted_table.scan_from(spark, table_path, key, start), output_path
    )
