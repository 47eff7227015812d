"""Line-based readers and writers for UTF-8 text files, with optional line numbering."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.functions.strings import base_name
from layover.operators.ordering import ROW, SLICE, with_row_number
from layover.schemas import LINE_TABLE_SCHEMA, to_ddl
from layover.sources.tables import PARQUET_MAGIC_PREFIX, is_table, read_table
from layover.workspace import checkpoint_eagerly, materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The low bits of monotonically_increasing_id hold the row index within a partition.
TASK_ROW_BITS = 33
# On highly repetitive lines, gzip's fastest level compresses as well as its default.
FAST_ZLIB = {"zlib.compress.level": "BEST_SPEED"}


def percent_decode(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_name_from_uri(uri: Column) -> Column:
    """Extract the decoded base name from Spark's percent-encoded file URI."""
    return percent_decode(base_name(uri))


def relative_file_name(spark: SparkSession, path: str, uri: Column) -> Column:
    """Return a file name that is unique within an input path: the base name, prefixed for a glob
    with the directories from the first wildcard onward."""
    base_dir = StorageDirectory(spark, re.sub(r"[^/]*[*?\[{].*", "", path) or ".")
    depth = urlsplit(base_dir.uri()).path.rstrip("/").count("/")
    return F.regexp_replace(uri, f"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/", "")


def fail_if_parquet(line: Column) -> Column:
    """Return a text line unchanged, or fail the job if it starts with the Parquet magic bytes."""
    error = F.raise_error("a Parquet file lies among the files that are read as text")
    return F.when(line.startswith(PARQUET_MAGIC_PREFIX), error).otherwise(line)


def _row_index_in_partition() -> Column:
    partition_id = F.spark_partition_id().cast("long")
    return F.monotonically_increasing_id() - F.shiftleft(partition_id, TASK_ROW_BITS)


def position_in_file(block_start: Column) -> Column:
    """Return a line position that increases within a file, since a block has no more lines than bytes."""
    return block_start + _row_index_in_partition()


def scan_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines, tagging each with the offset of its file block (input split)."""
    return spark.read.text(path).select(
        "_metadata.file_path",
        file_name_from_uri(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias(SLICE),
        F.monotonically_increasing_id().alias(ROW),
        fail_if_parquet(F.col("value")).alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line`` for every line in a single pass."""
    if is_table(spark, path):
        return read_table(
            spark, path, {"file_name": "string", "line": "string"}, ["file_name"]
        )
    return scan_blocks(spark, path).select("file_name", "line")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in a single pass, with a ``line_id`` that increases across files in name order.

    The IDs are not consecutive and may differ between scans; only their order is deterministic.
    """
    if is_table(spark, path):
        return read_numbered_lines(spark, path).drop("received_at")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    id_range_size = F.col("length") + 2**TASK_ROW_BITS
    start_id = F.sum(id_range_size).over(Window.orderBy("file_path")) - id_range_size
    file_offsets = materialize(files.select("file_path", start_id.alias("start")))
    lines = scan_blocks(spark, path).withColumn("place", position_in_file(F.col(SLICE)))
    line_id = (F.col("start") + F.col("place")).alias("line_id")
    return lines.join(file_offsets, "file_path").select(line_id, "file_name", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with ``line_id`` and ``received_at``, for jobs whose output references input lines.

    Lines are numbered consecutively from 1 across files in name order, regardless of input splits.
    This requires checkpointing the text. ``received_at`` is the file's modification time.
    """
    if is_table(spark, path):
        return read_table(
            spark, path, LINE_TABLE_SCHEMA, optional=["file_name", "received_at"]
        )
    blocks = scan_blocks(spark, path).withColumn(SLICE, F.struct("file_path", SLICE))
    blocks = checkpoint_eagerly(blocks.drop("file_path"))
    return with_row_number(blocks, "line_id").select(*LINE_TABLE_SCHEMA)


def write_lines(
    df: DataFrame, line: Column, path: str, compression: str | None = None
) -> None:
    """Write one line per row and one file per partition, preserving row order.

    ``compression`` is the name of a Spark text codec, such as ``gzip``.
    """
    text = F.col("line")
    # Readers strip a BOM at the start of a file, so text that starts with one needs an extra BOM.
    needs_bom = (_row_index_in_partition() == 0) & text.startswith(BYTE_ORDER_MARK)
    escaped_text = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(
        text
    )
    writer = df.select(line.alias("line")).select(escaped_text).write
    writer.options(**FAST_ZLIB).text(path, compression)


def write_report(df: DataFrame, line: Column, path: str, order: str) -> DataFrame:
    """Write a result of bounded size as a single sorted file and return the checkpointed DataFrame."""
    report = checkpoint_eagerly(df)
    write_lines(report.coalesce(1).sortWithinPartitions(order), line, path)
    return report


def write_partitioned_lines(
    df: DataFrame,
    line: Column,
    path: str,
    partition_col: str,
    expected_values: Iterable[object] = (),
) -> None:
    """Write lines partitioned by ``partition_col``. Expected values get a directory even if empty.

    Each task writes its own files in each directory, so large partitions are written in parallel.
    """
    df.select(partition_col, line).write.partitionBy(partition_col).text(path)
    output_dir = StorageDirectory(df.sparkSession, path)
    for value in expected_values:
        output_dir.create(f"{partition_col}={value}")


def read_partitioned_lines(
    spark: SparkSession, path: str, partition_col: str, dtype: str
) -> DataFrame:
    """Read the output of ``write_partitioned_lines``, including the partition column."""
    lines = (
        spark.read.schema(to_ddl({"value": "string", partition_col: "string"}))
        .format("text")
        .load(path)
    )
    # With no files, Spark cannot discover the partition column and would treat it as a data column.
    if not lines.inputFiles():
        lines = spark.createDataFrame([], lines.schema)
    return lines.select(F.col(partition_col).cast(dtype), F.col("value").alias("line"))
