"""Read text records with byte offsets. For compressed files, offsets refer to the decompressed data."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.strings import base_name
from layover.operators.ordering import with_exclusive_prefix_sum
from layover.sources.hadoop_files import read_text_records
from layover.sources.tables import is_table
from layover.sources.text import (
    BYTE_ORDER_MARK,
    relative_file_name,
    read_numbered_lines,
    fail_if_parquet,
)
from layover.workspace import materialize

BOM_LENGTH_BYTES = len(BYTE_ORDER_MARK.encode())
COMPRESSION_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
# Hadoop can split a bzip2 file, but cannot determine each split's offset in the decompressed text.
NO_SPLIT_SETTINGS = {"mapreduce.input.fileinputformat.split.minsize": str(2**62)}


def _detect_compression_formats(spark: SparkSession, path: str) -> set[str]:
    return {
        suffix
        for uri in spark.read.text(path).inputFiles()
        for suffix in re.findall(COMPRESSION_SUFFIX_PATTERN, uri)
    }


def _scan_records(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read text records with their source ``path``, in a single pass and without a shuffle."""
    settings = {"textinputformat.record.delimiter": separator} if separator else {}
    if "bz2" in _detect_compression_formats(spark, path):
        settings |= NO_SPLIT_SETTINGS
    records = read_text_records(spark, path, settings).withColumn(
        "path", F.input_file_name()
    )
    return records.withColumn("line", fail_if_parquet(F.col("line")))


def _next_offsets(offsets: pa.Array) -> pa.Array:
    return pa.concat_arrays([offsets[1:], pa.nulls(1, offsets.type)])


def read_lines_with_offsets(
    spark: SparkSession, path: str, keep_mark: bool = True
) -> DataFrame:
    """Read ``file_name``, ``byte_offset`` and ``line`` for every line.

    For tables, offsets assume LF-terminated lines in ``line_id`` order. With ``keep_mark``, a file's
    byte order mark (BOM) is kept in its first line, so that line lengths add up to the offsets.
    """
    line = F.col("line")
    if is_table(spark, path):
        lines = read_numbered_lines(spark, path).drop("received_at")
        length = F.octet_length(line) + 1
        lines = with_exclusive_prefix_sum(
            lines, ["file_name"], ["line_id"], "byte_offset", length
        )
        return lines.select("file_name", "byte_offset", "line")
    lines = _scan_records(spark, path)
    if keep_mark:
        # The reader strips the BOM but counts its bytes, so detect it from the second line's offset.
        # Only the offsets are sent to the Python worker.
        block_end = F.when(
            ~F.col("path").rlike(COMPRESSION_SUFFIX_PATTERN),
            F.input_file_block_length(),
        )
        lines = lines.withColumn(
            "block_end", F.when(F.col("byte_offset") == 0, block_end)
        )
        end_offset = F.coalesce(
            F.arrow_udf(_next_offsets, "long")("byte_offset"), "block_end"
        )
        has_bom = (F.col("byte_offset") == 0) & (
            end_offset - F.octet_length(line) >= BOM_LENGTH_BYTES
        )
        line = F.when(has_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    return lines.select(
        base_name(F.col("path")).alias("file_name"), "byte_offset", line.alias("line")
    )


def _estimate_text_lengths(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Return a lower bound on the text ``length`` of each ``path`` that includes its last separator."""
    if not _detect_compression_formats(spark, path):
        return spark.read.format("binaryFile").load(path).select("path", "length")
    # The length requires decompression. The reader drops a trailing separator, so split on its prefix.
    end_offset = F.col("byte_offset") + F.octet_length("line")
    return (
        _scan_records(spark, path, separator[:-1])
        .groupBy("path")
        .agg(F.max(end_offset).alias("length"))
    )


def read_chunks(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Split files on a multi-character separator, so that even a single file can be read in parallel.

    Each row has ``file_name`` (see ``relative_file_name``), ``byte_offset``, the chunk as ``line``, and
    ``is_closed``, which is true if a separator terminates it. Only a file's last chunk can be unterminated.
    """
    end_offset = F.col("byte_offset") + F.octet_length("line") + len(separator.encode())
    chunks = _scan_records(spark, path, separator).join(
        materialize(_estimate_text_lengths(spark, path, separator)), "path"
    )
    file_name = relative_file_name(spark, path, F.col("path")).alias("file_name")
    return chunks.select(
        file_name,
        "byte_offset",
        "line",
        (end_offset <= F.col("length")).alias("is_closed"),
    )
