"""Flight tables sorted by key, with key lookups and range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.functions.dates import day_key, flight_date
from layover.jobs import storage as jobs
from layover.plans.sql import FLIGHT_DATE_SQL, VALID_FLIGHT_LINES_SQL
from layover.plans.tables import load_flights, load_lines, table_path
from layover.sources import sorted_table
from layover.sources.flights import parse_flights
from layover.workspace import scratch_path


def _store_by_aircraft(spark: SparkSession, data_dir: str) -> str:
    sorted_path = scratch_path(spark, "by-aircraft")
    jobs.sorted_key_table(
        spark, table_path(data_dir, "flights"), sorted_path, key="tail_num"
    )
    return sorted_path


def sorted_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flights sorted by tail number and return the entries, numbered in stored order."""
    entries = sorted_table.scan_from(
        spark, _store_by_aircraft(spark, data_dir), "tail_num"
    )
    return entries.select("entry_number", "tail_num", "record_id", "origin", "dest")


SORTED_KEY_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY tail_num, record_id) AS entry_number,
    tail_num, record_id, origin, dest
FROM flights WHERE tail_num IS NOT NULL"""


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first stored flight for each tail number in the raw flight lines."""
    lookup_keys = parse_flights(
        load_lines(spark, data_dir, "flight_lines"), ["tail_num"]
    )
    sorted_path = _store_by_aircraft(spark, data_dir)
    columns = [
        "record_id",
        "flight_year",
        "flight_month",
        "day_of_month",
        "origin",
        "dest",
    ]
    matches = sorted_table.look_up(
        spark, sorted_path, lookup_keys, "record_id", columns
    )
    date = flight_date().alias("flight_date")
    return matches.select("tail_num", "record_id", date, "origin", "dest")


KEY_LOOKUP_SQL = f"""
SELECT tail_num, record_id, {FLIGHT_DATE_SQL} AS flight_date, origin, dest
FROM flights WHERE tail_num IN (SELECT tail_num FROM {VALID_FLIGHT_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY tail_num ORDER BY record_id) = 1"""


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan flights from 2008-01-01 onward, in order, from a table keyed by yyyyMMdd."""
    sorted_path = scratch_path(spark, "by-day")
    flights = load_flights(spark, data_dir).withColumn("day_key", day_key())
    sorted_table.write_sorted(flights, sorted_path, ["day_key", "record_id"])
    entries = sorted_table.scan_from(spark, sorted_path, "day_key", start=20080101)
    return entries.select("entry_number", "day_key", "record_id", "origin", "dest")


KEY_RANGE_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY day_key, record_id) AS entry_number,
    day_key, record_id, origin, dest
FROM (SELECT *, strftime({FLIGHT_DATE_SQL}, '%Y%m%d')::BIGINT AS day_key FROM flights)
WHERE day_key >= 20080101"""
