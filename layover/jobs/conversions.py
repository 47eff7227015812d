"""Jobs that convert delay records between text, XML, Avro and SequenceFile formats."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.parsing import NULL_MARKER
from layover.functions.strings import split_on_last, joined
from layover.operators import audits
from layover.operators.flights import delay_records
from layover.operators.ordering import with_exclusive_prefix_sum
from layover.schemas import DELAY_RECORD_SCHEMA, ROUTE_COLUMNS
from layover.sources import xml_files
from layover.sources.avro_files import read_delay_avro, write_delay_avro
from layover.sources.flights import (
    format_delay_line,
    parse_delay_lines,
    parse_delay_records,
    read_flights,
)
from layover.sources.offsets import read_lines_with_offsets
from layover.sources.sequence_files import read_delay_sequence, write_delay_sequence
from layover.sources.text import read_lines, write_lines
from layover.workspace import (
    cached_on_disk,
    checkpoint_eagerly,
    ensure_min_partitions,
    materialize,
)


class BadRecordError(Exception):
    """Raised when a conversion encounters a malformed record in strict mode."""


def text_to_xml(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert flight CSV files to XML delay records, each keyed by its line's byte offset."""
    lines = read_lines_with_offsets(spark, input_path, keep_mark=False)
    records = parse_delay_records(lines, keep=["byte_offset"])
    xml_files.write_delay_xml(records, "byte_offset", output_path)
    output_schema = {
        **DELAY_RECORD_SCHEMA,
        "flight_month": "string",
        "day_of_month": "string",
    }
    output_df = xml_files.read_delay_xml(spark, output_path, output_schema)
    return output_df.withColumnRenamed("key", "byte_offset")


def text_to_avro(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert flight CSV files to Avro files of delay records."""
    write_delay_avro(parse_delay_records(read_lines(spark, input_path)), output_path)
    return read_delay_avro(spark, output_path)


def avro_to_text(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert Avro delay records to comma-separated lines, omitting the carrier column."""
    line = joined(name for name in DELAY_RECORD_SCHEMA if name != "carrier")
    write_lines(read_delay_avro(spark, input_path), line, output_path)
    return read_lines(spark, output_path).select("line")


def xml_to_sequence(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    root_tag: str = xml_files.ROOT_TAG,
    record_tag: str = xml_files.RECORD_TAG,
    compression: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert XML delay records to SequenceFiles, keyed by source file and record number.

    Malformed records are quarantined, along with the names of files missing a closing root tag. In
    strict mode, a malformed record instead fails the job before any output is written.
    """
    parsed_df = xml_files.read_delay_xml_permissive(
        spark, input_path, root_tag, record_tag
    )
    is_valid = F.col("is_good")
    records = checkpoint_eagerly(
        parsed_df.withColumn("element", F.when(~is_valid, F.col("element")))
    )
    if strict and (bad_record := records.filter(~is_valid).first()):
        raise BadRecordError(
            f"{bad_record.file_name} holds a bad record: {bad_record.element}"
        )
    audits.get_xml_errors(records).write.parquet(quarantine_path)

    valid_df = records.filter(is_valid).drop("element")
    numbered_df = with_exclusive_prefix_sum(
        valid_df, ["file_name"], ["position"], "record_number", F.lit(1)
    )
    key = joined(["file_name", "record_number"], "#")
    write_delay_sequence(numbered_df, key, output_path, compression)

    file_name, record_number = split_on_last(F.col("key"), "#")
    return read_delay_sequence(spark, output_path).select(
        file_name.alias("file_name"),
        record_number.cast("long").alias("record_number"),
        *DELAY_RECORD_SCHEMA,
    )


def sequence_to_text(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Convert SequenceFiles of delay records to comma-separated lines, dropping the keys."""
    write_lines(
        read_delay_sequence(spark, input_path), format_delay_line(), output_path
    )
    return read_lines(spark, output_path).select("line")


def xml_file_validation(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    root_tag: str = xml_files.ROOT_TAG,
    record_tag: str = xml_files.RECORD_TAG,
) -> DataFrame:
    """Write a table of each XML file's valid and malformed record counts and whether it is complete."""
    parsed_df = xml_files.read_delay_xml_permissive(
        spark, input_path, root_tag, record_tag
    )
    documents = xml_files.list_documents(spark, input_path)
    return materialize(audits.validate_xml_files(parsed_df, documents), output_path)


def format_conversion_audit(
    spark: SparkSession, flights_path: str, output_path: str
) -> DataFrame:
    """Round-trip delay records through XML, SequenceFile, Avro and text; fail if any total changes."""
    source_df = delay_records(read_flights(spark, flights_path)).fillna(
        NULL_MARKER, list(ROUTE_COLUMNS)
    )
    paths = {
        stage: f"{output_path}/{stage}" for stage in ("xml", "sequence", "avro", "text")
    }
    copies = {}
    with ExitStack() as stack:

        def cache_records(records: DataFrame) -> DataFrame:
            """Cache records on disk so one scan serves both the next write and the audit totals."""
            return stack.enter_context(cached_on_disk(records))

        source_df = cache_records(source_df)
        xml_files.write_delay_xml(
            ensure_min_partitions(source_df), "record_id", paths["xml"]
        )
        copies["xml"] = cache_records(xml_files.read_delay_xml(spark, paths["xml"]))
        write_delay_sequence(copies["xml"], F.col("key"), paths["sequence"])
        copies["sequence"] = cache_records(
            read_delay_sequence(spark, paths["sequence"]).drop("key")
        )
        write_delay_avro(copies["sequence"], paths["avro"])
        copies["avro"] = cache_records(read_delay_avro(spark, paths["avro"]))
        write_lines(copies["avro"], format_delay_line(), paths["text"])
        copies["text"] = parse_delay_lines(read_lines(spark, paths["text"]))
        return audits.audit_copies(source_df, copies)
