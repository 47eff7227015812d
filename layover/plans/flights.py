"""Flight-level export, sort and lookup queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.jobs import flights as jobs
from layover.operators import flights, lookups
from layover.operators.ordering import slice_by_partition, with_row_number
from layover.plans.sql import (
    AIRPORT_NAMES_SQL,
    CARRIER_NAMES_SQL,
    DELAY_RECORD_COLUMNS_SQL,
    FLIGHT_DATE_SQL,
    STATUS_SQL,
    padded_sql,
    trimmed_sql,
)
from layover.plans.tables import load_flights, table_path
from layover.schemas import CLOCK_COLUMNS
from layover.sources.flights import format_delay_line
from layover.sources.masters import read_airports, read_carriers
from layover.sources.text import write_lines
from layover.workspace import scratch_path


def delay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date, delays and route, defaulting missing delays to 0."""
    return flights.delay_records(load_flights(spark, data_dir))


DELAY_RECORDS_SQL = f"SELECT record_id, {DELAY_RECORD_COLUMNS_SQL} FROM flights"


def delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights at least a minute late, tagged as delayed at origin, destination or both."""
    output_path = scratch_path(spark, "delayed-flights")
    return jobs.delayed_flights(
        spark, table_path(data_dir, "flights"), output_path, threshold=1
    )


DELAYED_FLIGHTS_SQL = f"""
SELECT strftime({FLIGHT_DATE_SQL}, '%m/%d/%Y') AS flight_date,
    {padded_sql("dep_time", 4)} AS dep_time, {padded_sql("arr_time", 4)} AS arr_time,
    origin, dest, distance, elapsed, sched_elapsed, dep_delay, arr_delay,
    CASE WHEN dep_delay >= 1 AND arr_delay >= 1 THEN 'B'
         WHEN dep_delay >= 1 THEN 'O' ELSE 'D' END AS delay_tag
FROM flights WHERE dep_delay >= 1 OR arr_delay >= 1"""


def flight_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's formatted date, zero-padded times and sort keys."""
    flights_with_keys = flights.format_calendar(
        flights.time_keys(load_flights(spark, data_dir))
    )
    sort_keys = ["departure_key", "arrival_key", "reverse_weekday"]
    return flights_with_keys.select(
        "record_id", "flight_date", *CLOCK_COLUMNS, *sort_keys
    )


FLIGHT_TIME_KEYS_SQL = f"""
SELECT record_id, strftime({FLIGHT_DATE_SQL}, '%m/%d/%Y') AS flight_date,
    {", ".join(f"{padded_sql(name, 4)} AS {name}" for name in CLOCK_COLUMNS)},
    strftime({FLIGHT_DATE_SQL}, '%Y%m%d') || {padded_sql("dep_time", 4)} AS departure_key,
    strftime({FLIGHT_DATE_SQL}, '%Y%m%d') || {padded_sql("arr_time", 4)} AS arrival_key,
    7 - day_of_week AS reverse_weekday
FROM flights"""


def route_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delay records into four outputs by on-time status and read them back."""
    output_path = scratch_path(spark, "by-status")
    return jobs.route_by_status(spark, table_path(data_dir, "flights"), output_path)


ROUTE_BY_STATUS_SQL = (
    f"SELECT {STATUS_SQL} AS status, {DELAY_RECORD_COLUMNS_SQL} FROM flights"
)


def sort_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delay records sorted by month ascending, weekday descending; return them with row numbers."""
    records = slice_by_partition(
        flights.sort_month_weekday(load_flights(spark, data_dir))
    )
    write_lines(records, format_delay_line(), scratch_path(spark, "sorted"))
    return with_row_number(records, "sort_position")


SORT_MONTH_WEEKDAY_SQL = f"""
SELECT row_number() OVER (ORDER BY flight_month, day_of_week DESC, record_id) AS sort_position,
    record_id, {DELAY_RECORD_COLUMNS_SQL}
FROM flights"""


def ordered_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition delay records into ten sorted shards with fixed bounds and read them back."""
    output_path = scratch_path(spark, "shards")
    return jobs.ordered_shards(
        spark, table_path(data_dir, "flights"), output_path, shards=10
    )


ORDERED_SHARDS_SQL = f"""
SELECT least(((flight_month - 1) * 7 + 7 - day_of_week) // 8, 9) AS shard, {DELAY_RECORD_COLUMNS_SQL}
FROM flights"""


def join_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich delay records with the carrier name, using a trimmed, case-insensitive join key."""
    return jobs.join_carrier(
        spark,
        table_path(data_dir, "flights"),
        table_path(data_dir, "carriers"),
        scratch_path(spark, "with-carriers"),
    )


JOIN_CARRIER_SQL = f"""
SELECT record_id, {DELAY_RECORD_COLUMNS_SQL}, coalesce(name, 'UNKNOWN') AS carrier_name
FROM flights LEFT JOIN {CARRIER_NAMES_SQL} ON carrier_key = lower({trimmed_sql("carrier")})"""


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich delay records with the origin airport, destination airport and carrier names."""
    return jobs.join_dimensions(
        spark,
        table_path(data_dir, "flights"),
        scratch_path(spark, "with-names"),
        table_path(data_dir, "airports"),
        table_path(data_dir, "carriers"),
    )


JOIN_DIMENSIONS_SQL = f"""
SELECT record_id, {DELAY_RECORD_COLUMNS_SQL}, coalesce(o.name, '') AS origin_name,
    coalesce(d.name, '') AS dest_name, coalesce(replace(description, ',', ''), '') AS carrier_name
FROM flights
LEFT JOIN {AIRPORT_NAMES_SQL} o ON o.iata = origin
LEFT JOIN {AIRPORT_NAMES_SQL} d ON d.iata = dest
LEFT JOIN (SELECT * FROM carriers
           QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_id DESC) = 1)
    ON code = carrier"""


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport and carrier codes in the flights that have no match in the master data."""
    return lookups.find_unmatched_codes(
        load_flights(spark, data_dir),
        read_airports(spark, table_path(data_dir, "airports")),
        read_carriers(spark, table_path(data_dir, "carriers")),
    )


UNLISTED_CODES_SQL = f"""
WITH listed AS (
    SELECT 'airports' AS master, iata AS code FROM airports UNION SELECT 'carriers', code FROM carriers),
used AS (
    SELECT unnest(['airports', 'airports', 'carriers']) AS master, unnest([origin, dest, carrier]) AS code
    FROM flights)
SELECT *, (SELECT min(l.code) FROM listed l WHERE l.master = u.master
           AND lower({trimmed_sql("l.code")}) = lower({trimmed_sql("u.code")})) AS suggestion
FROM (SELECT master, code, count(*) AS uses
      FROM used ANTI JOIN listed USING (master, code) GROUP BY 1, 2) u"""
