"""Queries over the contents of downloaded ZIP archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.jobs import archives as jobs
from layover.operators.counting import document_word_count
from layover.plans.tables import table_path
from layover.sources.archives import read_archives, decode_text_entries, unpack_archives
from layover.workspace import scratch_path


def zip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives and return each entry's name, size and SHA-256, read back from the output table."""
    output_path = scratch_path(spark, "entries")
    return jobs.zip_ingest(
        spark, table_path(data_dir, "zip_downloads"), output_path
    ).select(
        "line_id",
        "entry_name",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def archive_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count and document frequency across the archived text files."""
    entries = unpack_archives(
        read_archives(spark, table_path(data_dir, "zip_downloads"))
    )
    return document_word_count(decode_text_entries(entries))
