"""Format conversion and validation queries for delay records in XML, Avro and SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.jobs import conversions as jobs
from layover.operators import audits
from layover.plans.sql import (
    CLASSIFIED_FLIGHT_LINES_SQL,
    VALID_FLIGHT_LINES_SQL,
    int_sql,
    padded_sql,
    trimmed_sql,
)
from layover.plans.tables import table_path
from layover.schemas import DELAY_RECORD_SCHEMA
from layover.sources.xml_files import XML_TAG_TO_COLUMN, read_delay_xml_permissive
from layover.workspace import scratch_path


def _child_sql(tag: str, data_type: str) -> str:
    text_sql = f"regexp_extract_all(element, '<{tag}>([^<]*)</{tag}>', 1)[1]"
    if data_type == "int":
        return int_sql(text_sql)
    for entity, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "''",
        "amp": "&",
    }.items():
        text_sql = f"replace({text_sql}, '&{entity};', '{character}')"
    return text_sql


# DuckDB has no XML parser, so this only handles well-formed records with plain-text child elements.
XML_RECORDS_SQL = f"""(
SELECT file_name, position,
    {", ".join(f"{_child_sql(tag, DELAY_RECORD_SCHEMA[name])} AS {name}" for tag, name in XML_TAG_TO_COLUMN.items())},
    {" AND ".join(f"{name} IS NOT NULL" for name in DELAY_RECORD_SCHEMA)} AS is_good
FROM (SELECT file_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
      FROM (SELECT file_name, regexp_extract_all(xml_text, '(?s)<rec>.*?</rec>') AS elements
            FROM delay_xml)))"""


def text_to_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid flight lines to XML and read them back with their source byte offsets."""
    output_path = scratch_path(spark, "xml")
    return jobs.text_to_xml(spark, table_path(data_dir, "flight_lines"), output_path)


_INVALID_XML_CHARS_SQL = r"'[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]'"

TEXT_TO_XML_SQL = f"""
SELECT byte_offset, flight_year, {padded_sql("flight_month", 2)} AS flight_month,
    {padded_sql("day_of_month", 2)} AS day_of_month, day_of_week,
    coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay,
    regexp_replace(f[17], {_INVALID_XML_CHARS_SQL}, '', 'g') AS origin,
    regexp_replace(f[18], {_INVALID_XML_CHARS_SQL}, '', 'g') AS dest,
    regexp_replace(f[9], {_INVALID_XML_CHARS_SQL}, '', 'g') AS carrier
FROM (SELECT *, (sum(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_id)
                 - strlen(line) - 1)::BIGINT AS byte_offset
      FROM {CLASSIFIED_FLIGHT_LINES_SQL})
WHERE line_class = 'valid'"""


def text_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid flight lines to Avro delay records and read them back."""
    output_path = scratch_path(spark, "avro")
    return jobs.text_to_avro(spark, table_path(data_dir, "flight_lines"), output_path)


TEXT_TO_AVRO_SQL = f"""
SELECT flight_year, flight_month, day_of_month, day_of_week, coalesce(dep_delay, 0) AS dep_delay,
    coalesce(arr_delay, 0) AS arr_delay, f[17] AS origin, f[18] AS dest, f[9] AS carrier
FROM {VALID_FLIGHT_LINES_SQL}"""


def xml_to_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid XML records to SequenceFiles and read them back, numbered per source file."""
    output_path = scratch_path(spark, "sequence")
    quarantine_path = scratch_path(spark, "quarantine")
    return jobs.xml_to_sequence(
        spark, table_path(data_dir, "delay_xml"), output_path, quarantine_path
    )


XML_TO_SEQUENCE_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY position) - 1 AS record_number,
    {", ".join(DELAY_RECORD_SCHEMA)}
FROM {XML_RECORDS_SQL} WHERE is_good"""


def good_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid XML delay records, including those from truncated files."""
    records = read_delay_xml_permissive(spark, table_path(data_dir, "delay_xml"))
    return records.filter("is_good").select("file_name", *DELAY_RECORD_SCHEMA)


GOOD_XML_RECORDS_SQL = f"""
SELECT file_name, {", ".join(DELAY_RECORD_SCHEMA)} FROM {XML_RECORDS_SQL} WHERE is_good"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid XML delay records by calendar month."""
    return audits.count_by_month(good_xml_records(spark, data_dir))


MONTHLY_COUNTS_SQL = f"""
SELECT flight_month, count(*) AS record_count FROM {XML_RECORDS_SQL} WHERE is_good GROUP BY 1"""


def xml_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each XML file's valid and invalid record counts and whether the file is complete."""
    output_path = scratch_path(spark, "validation")
    return jobs.xml_file_validation(
        spark, table_path(data_dir, "delay_xml"), output_path
    )


XML_FILE_VALIDATION_SQL = f"""
SELECT file_name, count(*) FILTER (is_good) AS good_records,
    count(*) FILTER (NOT is_good) AS bad_records, is_complete,
    coalesce(sum(arr_delay) FILTER (is_good), 0)::BIGINT AS total_arr_delay
FROM (SELECT file_name, ends_with({trimmed_sql("xml_text")}, '</recs>') AS is_complete
      FROM delay_xml)
LEFT JOIN {XML_RECORDS_SQL} USING (file_name)
GROUP BY file_name, is_complete"""


def format_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly flight control totals after each of four consecutive format conversions."""
    output_path = scratch_path(spark, "conversions")
    return jobs.format_conversion_audit(
        spark, table_path(data_dir, "flights"), output_path
    )


FORMAT_CONVERSION_AUDIT_SQL = """
SELECT unnest(['xml', 'sequence', 'avro', 'text']) AS stage, *
FROM (SELECT flight_year, count(*) AS record_count,
          sum(coalesce(arr_delay, 0))::BIGINT AS total_arr_delay,
          sum(coalesce(dep_delay, 0))::BIGINT AS total_dep_delay,
          count(DISTINCT (origin, dest, carrier)) AS route_count
      FROM flights GROUP BY 1)"""
