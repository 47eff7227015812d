"""Jobs that download archives and consolidate their small files into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.sources.archives import read_archives, unpack_archives
from layover.sources.downloads import fetch_all
from layover.sources.text import read_numbered_lines
from layover.workspace import materialize


def manifest_fetch(
    spark: SparkSession,
    list_path: str,
    target_path: str,
    report_path: str | None = None,
) -> DataFrame:
    """Download the URLs in a manifest to one directory in parallel, skipping existing files.

    If a report path is given, the status of each manifest line is written there as a table.
    """
    manifest = read_numbered_lines(spark, list_path).withColumnRenamed("line", "url")
    report = fetch_all(manifest, target_path)
    return materialize(report, report_path) if report_path else report


def zip_ingest(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Extract ZIP archives into a single table of archive, entry name and content.

    Entries are written to the outcome=unpacked partition. Archives that cannot be fully read are
    listed in outcome=unreadable.
    """
    outcome = F.when(F.col("error").isNull(), "unpacked").otherwise("unreadable")
    entries = unpack_archives(read_archives(spark, input_path)).withColumn(
        "outcome", outcome
    )
    entries.write.partitionBy("outcome").parquet(output_path)
    output_df = spark.read.schema(entries.schema).parquet(output_path)
    return output_df.filter(F.col("outcome") == "unpacked").drop("error", "outcome")
