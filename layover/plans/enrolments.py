"""Queries over course enrolment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.jobs import enrolments as jobs
from layover.operators import enrolments
from layover.plans.sql import VALID_ENROLMENTS_SQL, int_sql
from layover.plans.tables import load_lines, table_path
from layover.schemas import ENROLMENT_SCHEMA
from layover.sources.delimited import read_delimited
from layover.sources.enrolments import filter_field_count, parse_enrolments
from layover.workspace import scratch_path


def _read_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_enrolments(load_lines(spark, data_dir, "enrolment_lines"))


def user_course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolment records per learner."""
    output_path = scratch_path(spark, "enrolment-counts")
    return jobs.user_course_count(
        spark, table_path(data_dir, "enrolment_lines"), output_path
    )


USER_COURSE_COUNT_SQL = (
    f"SELECT uid, count(*) AS enrolment_count FROM {VALID_ENROLMENTS_SQL} GROUP BY 1"
)


def enrolment_daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enrolment dates and IDs to daily extracts and read them back."""
    output_path = scratch_path(spark, "extracts")
    quarantine_path = scratch_path(spark, "quarantine")
    return jobs.enrolment_daily_extract(
        spark, table_path(data_dir, "enrolment_lines"), output_path, quarantine_path
    )


ENROLMENT_DAILY_EXTRACT_SQL = f"""
SELECT chosen AS select_date, nullif(uid, '') AS uid, nullif(term_id, '') AS term_id,
    nullif(course_id, '') AS course_id, year(chosen)::INT AS select_year,
    month(chosen)::INT AS select_month, day(chosen)::INT AS select_day
FROM (SELECT *, TRY_CAST(select_date AS DATE) AS chosen FROM {VALID_ENROLMENTS_SQL}
      WHERE regexp_full_match(select_date, '(19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9]'))
WHERE chosen IS NOT NULL"""


def top_courses_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five courses in each district by distinct learner count."""
    return enrolments.top_courses_by_district(
        _read_enrolments(spark, data_dir), count=5
    )


TOP_COURSES_BY_DISTRICT_SQL = f"""
SELECT district,
    row_number() OVER (PARTITION BY district ORDER BY learners DESC, course_id)::INT AS place,
    course_id, learners, enrolment_count
FROM (SELECT district, course_id, count(DISTINCT uid) AS learners, count(*) AS enrolment_count
      FROM {VALID_ENROLMENTS_SQL} WHERE uid <> '' AND course_id <> '' GROUP BY 1, 2)
QUALIFY place <= 5"""


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related courses for each course, ranked by shared learner count."""
    return enrolments.related_courses(_read_enrolments(spark, data_dir), count=5)


RELATED_COURSES_SQL = f"""
WITH taken AS (SELECT DISTINCT uid, course_id FROM {VALID_ENROLMENTS_SQL} WHERE uid <> '' AND course_id <> '')
SELECT a.course_id,
    row_number() OVER (PARTITION BY a.course_id ORDER BY count(*) DESC, b.course_id)::INT AS place,
    b.course_id AS related_course_id, count(*) AS shared_learners
FROM taken a JOIN taken b ON a.uid = b.uid AND a.course_id <> b.course_id
GROUP BY a.course_id, b.course_id QUALIFY place <= 5"""


def approx_course_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct learner counts per course and across all courses."""
    return enrolments.approx_course_learners(_read_enrolments(spark, data_dir))


EXACT_COURSE_LEARNERS_SQL = f"""
SELECT course_id, count(*), count(DISTINCT uid) FROM {VALID_ENROLMENTS_SQL}
WHERE uid <> '' AND course_id <> '' GROUP BY ROLLUP (course_id)"""


def complete_enrolment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw enrolment lines that have exactly nine fields."""
    return filter_field_count(load_lines(spark, data_dir, "enrolment_lines")).drop(
        "fields"
    )


COMPLETE_ENROLMENT_LINES_SQL = """
SELECT file_name, line FROM enrolment_lines WHERE regexp_full_match(line, '([^,]*,){8}[^,]+,*')"""


def typed_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all enrolment lines with integer term and course IDs; unparseable values become null."""
    schema = {**ENROLMENT_SCHEMA, "term_id": "int", "course_id": "int"}
    return read_delimited(spark, table_path(data_dir, "enrolment_lines"), schema)


TYPED_ENROLMENTS_SQL = f"""
SELECT f[1] AS uid, f[2] AS nickname, f[3] AS birthdate, f[4] AS gender, f[5] AS district,
    f[6] AS last_login_time, {int_sql("f[7]")} AS term_id, {int_sql("f[8]")} AS course_id,
    f[9] AS select_date
FROM (SELECT [nullif(field, '') FOR field IN string_split(line, ',')] AS f FROM enrolment_lines)"""
