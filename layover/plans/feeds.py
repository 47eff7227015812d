"""Queries over the raw flight feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.jobs import feeds as jobs
from layover.operators import columns, feeds
from layover.operators.corrections import CORRECTABLE_COLUMNS
from layover.plans.sql import (
    CLASSIFIED_FLIGHT_LINES_SQL,
    FLIGHT_DATE_SQL,
    VALID_FLIGHT_LINES_SQL,
    padded_sql,
)
from layover.plans.tables import load_lines, table_path
from layover.schemas import FLIGHT_SCHEMA, FLIGHT_KEY
from layover.sources.flights import raw_field, valid_lines
from layover.sources.headers import drop_headers
from layover.workspace import scratch_path


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten formatted summary fields for each valid flight line."""
    output_path = scratch_path(spark, "summaries")
    return jobs.flight_summary(spark, table_path(data_dir, "flight_lines"), output_path)


FLIGHT_SUMMARY_SQL = f"""
SELECT printf('%02d/%02d/%d', flight_month, day_of_month, flight_year) AS flight_date,
    CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN {padded_sql("f[5]", 4)} END AS dep_time,
    CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN {padded_sql("f[7]", 4)} END AS arr_time,
    origin, dest, distance, elapsed, sched_elapsed, dep_delay, arr_delay
FROM {VALID_FLIGHT_LINES_SQL}"""


def split_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines partitioned by calendar month and read them back."""
    output_path = scratch_path(spark, "by-month")
    return jobs.split_by_month(spark, table_path(data_dir, "flight_lines"), output_path)


SPLIT_BY_MONTH_SQL = f"SELECT flight_month, line FROM {VALID_FLIGHT_LINES_SQL}"


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's valid line count and its rejected line counts by reason."""
    return feeds.feed_quality(load_lines(spark, data_dir, "flight_lines"))


FEED_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (line_class = 'empty') AS empty_lines,
    count(*) FILTER (line_class = 'header') AS header_lines,
    count(*) FILTER (line_class = 'wrong_width') AS wrong_width_lines,
    count(*) FILTER (line_class = 'bad_date') AS bad_date_lines,
    count(*) FILTER (line_class = 'valid') AS valid_lines,
    count(*) FILTER (line_class = 'valid' AND (f[15] <> 'NA' AND arr_delay IS NULL
        OR f[16] <> 'NA' AND dep_delay IS NULL)) AS unreadable_delay_lines,
    min(TRY({FLIGHT_DATE_SQL})) FILTER (line_class = 'valid') AS first_date,
    max(TRY({FLIGHT_DATE_SQL})) FILTER (line_class = 'valid') AS last_date
FROM {CLASSIFIED_FLIGHT_LINES_SQL} GROUP BY 1"""


def flight_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the flight history and return the latest record for each flight."""
    history_path = scratch_path(spark, "history")
    quarantine_path = scratch_path(spark, "quarantine")
    jobs.store_flight_history(spark, table_path(data_dir, "flights"), history_path)
    feed_path = table_path(data_dir, "flight_lines")
    merged = jobs.flight_corrections_merge(
        spark, feed_path, history_path, quarantine_path
    )
    return merged.select(*FLIGHT_KEY, "dest", "dep_delay", "arr_delay", "outcome")


FLIGHT_CORRECTIONS_MERGE_SQL = f"""
SELECT flight_date, carrier, flight_num, origin, dest, dep_delay, arr_delay,
    CASE WHEN line_id IS NULL THEN 'kept'
         WHEN count(record_id) OVER flight > 0 THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT *, TRY({FLIGHT_DATE_SQL}) AS flight_date
      FROM (FROM flights UNION ALL BY NAME FROM {VALID_FLIGHT_LINES_SQL}))
WINDOW flight AS (PARTITION BY flight_date, carrier, flight_num, origin)
QUALIFY row_number() OVER (
    flight ORDER BY received_at DESC NULLS LAST, line_id DESC, record_id DESC) = 1"""


def correction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the matched flights whose value an upsert would keep, change, fill or clear."""
    feed_path = table_path(data_dir, "flight_lines")
    history_path = table_path(data_dir, "flights")
    return jobs.correction_preview(
        spark, feed_path, history_path, scratch_path(spark, "preview")
    )


_COMPARED_FIELDS_SQL = ", ".join(
    f"{{'field': '{name}', 'was': h.{name}::VARCHAR, 'becomes': d.{name}::VARCHAR}}"
    for name in CORRECTABLE_COLUMNS
)

CORRECTION_PREVIEW_SQL = f"""
WITH history AS (
    SELECT *, (flight_year, flight_month, day_of_month, carrier, flight_num, origin) AS flight
    FROM flights QUALIFY row_number() OVER (PARTITION BY flight ORDER BY record_id DESC) = 1),
delivered AS (
    SELECT *, (flight_year, flight_month, day_of_month, carrier, flight_num, origin) AS flight
    FROM {VALID_FLIGHT_LINES_SQL}
    QUALIFY row_number() OVER (PARTITION BY flight ORDER BY received_at DESC, line_id DESC) = 1)
SELECT field, count(*) FILTER (was IS NOT DISTINCT FROM becomes) AS unchanged,
    count(*) FILTER (was <> becomes) AS changed, count(becomes) FILTER (was IS NULL) AS filled,
    count(was) FILTER (becomes IS NULL) AS cleared
FROM (SELECT unnest([{_COMPARED_FIELDS_SQL}], recursive := true)
      FROM history h JOIN delivered d ON h.flight IS NOT DISTINCT FROM d.flight)
GROUP BY 1"""


def headerless_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header lines from the raw feed, wherever they appear in a file."""
    return drop_headers(load_lines(spark, data_dir, "flight_lines"), "flights")


HEADERLESS_FLIGHT_LINES_SQL = """
SELECT file_name, line FROM flight_lines WHERE lower(split_part(line, ',', 1)) <> 'year'"""


def defaulted_delays_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each valid line's delays and flags, defaulting unparseable values to 0 and false."""
    defaults = {"dep_delay": 0, "arr_delay": 0, "cancelled": False, "diverted": False}
    lines = valid_lines(load_lines(spark, data_dir, "flight_lines"))
    raw_values = lines.select(
        "file_name", *[raw_field(name).alias(name) for name in defaults]
    )
    return columns.cast_with_defaults(raw_values, defaults)


DEFAULTED_DELAYS_AND_FLAGS_SQL = f"""
SELECT file_name, coalesce(dep_delay, 0) AS dep_delay, coalesce(arr_delay, 0) AS arr_delay,
    coalesce(cancelled = 1, false) AS cancelled, coalesce(diverted = 1, false) AS diverted
FROM {VALID_FLIGHT_LINES_SQL}"""


def route_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select carrier, flight number, origin and dest from every raw line, including invalid ones."""
    field_indices = [
        list(FLIGHT_SCHEMA).index(name)
        for name in ("carrier", "flight_num", "origin", "dest")
    ]
    return columns.select_csv_fields(
        load_lines(spark, data_dir, "flight_lines"), "line", field_indices, "|"
    )


ROUTE_FIELDS_SQL = """
SELECT file_name, array_to_string([coalesce(f[n], 'NA') FOR n IN [9, 10, 17, 18]], '|') AS line
FROM (SELECT file_name, string_split(line, ',') AS f FROM flight_lines)"""
