"""Jobs that process course enrolment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.operators import enrolments
from layover.schemas import ENROLMENT_SCHEMA
from layover.sources.catalog import register_csv_table, replace_table
from layover.sources.delimited import write_counts
from layover.sources.enrolments import (
    parse_enrolments,
    read_daily_extracts,
    parse_table_rows,
    write_daily_extracts,
)
from layover.sources.text import read_lines
from layover.workspace import materialize


def user_course_count(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count enrolment records per learner."""
    records = parse_enrolments(read_lines(spark, input_path))
    return write_counts(enrolments.user_course_count(records), output_path)


def related_courses(
    spark: SparkSession, input_path: str, output_path: str, count: int = 5
) -> DataFrame:
    """Write a table of each course's top related courses, ranked by number of shared learners."""
    records = parse_enrolments(read_lines(spark, input_path))
    return materialize(enrolments.related_courses(records, count), output_path)


def enrolment_external_table(
    spark: SparkSession, table: str, input_path: str
) -> DataFrame:
    """Register a directory of enrolment files as an external table with nine string columns."""
    return register_csv_table(spark, table, ENROLMENT_SCHEMA, input_path)


def enrolment_load_overwrite(
    spark: SparkSession, table: str, delivery_path: str, table_path: str
) -> DataFrame:
    """Overwrite an enrolment table with an incoming batch, creating the table if it does not exist."""
    return replace_table(
        parse_table_rows(read_lines(spark, delivery_path)), table, table_path
    )


def enrolment_daily_extract(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write one extract per day with only the date and the learner, term and course ids.

    Extracts for dates present in the input are overwritten. Other dates are left unchanged.
    """
    write_daily_extracts(read_lines(spark, input_path), output_path, quarantine_path)
    return read_daily_extracts(spark, output_path)
