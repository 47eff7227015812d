"""Flight punctuality by month, carrier, route and airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.jobs import flights as jobs
from layover.operators import columns, punctuality
from layover.plans.sql import (
    AIRPORT_NAMES_SQL,
    CARRIER_NAMES_SQL,
    STATUS_SQL,
    padded_sql,
    share_sql,
    trimmed_sql,
)
from layover.plans.tables import load_flights, table_path
from layover.sources.masters import read_airports, read_carriers
from layover.workspace import scratch_path

DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

MONTHLY_SHARES_SQL = f"""{padded_sql("flight_month", 2)} AS flight_month, count(*) AS flight_count,
    {share_sql("coalesce(arr_delay, 0) <= 0")} AS arr_on_time_share,
    {share_sql("arr_delay > 0")} AS arr_delayed_share,
    {share_sql("coalesce(dep_delay, 0) <= 0")} AS dep_on_time_share,
    {share_sql("dep_delay > 0")} AS dep_delayed_share,
    {share_sql("cancelled = 1")} AS cancelled_share,
    {share_sql("diverted = 1")} AS diverted_share"""


def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of on-time, delayed, cancelled and diverted flights per calendar month."""
    output_path = scratch_path(spark, "monthly-punctuality")
    return jobs.monthly_punctuality(spark, table_path(data_dir, "flights"), output_path)


MONTHLY_PUNCTUALITY_SQL = f"SELECT {MONTHLY_SHARES_SQL} FROM flights GROUP BY 1"


def carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of delayed and cancelled flights per carrier and year, with carrier names."""
    carriers = read_carriers(spark, table_path(data_dir, "carriers"))
    return punctuality.carrier_punctuality(load_flights(spark, data_dir), carriers)


CARRIER_PUNCTUALITY_SQL = f"""
SELECT carrier_key, flight_year, coalesce(name, 'UNKNOWN') AS carrier_name,
    count(*) AS flight_count,
    {share_sql("arr_delay > 0")} AS arr_delayed_share,
    {share_sql("dep_delay > 0")} AS dep_delayed_share,
    {share_sql("cancelled = 1")} AS cancelled_share
FROM (SELECT *, lower({trimmed_sql("carrier")}) AS carrier_key FROM flights)
LEFT JOIN {CARRIER_NAMES_SQL} USING (carrier_key)
GROUP BY 1, 2, 3"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by departure and arrival delay status."""
    return punctuality.status_counts(load_flights(spark, data_dir))


STATUS_COUNTS_SQL = f"""
SELECT status, count(record_id) AS flight_count
FROM (VALUES ('OnTimeDepOnTimeArr'), ('DelayedDepOnTimeArr'),
             ('OnTimeDepDelayedArr'), ('DelayedDepDelayedArr')) AS statuses(status)
LEFT JOIN (SELECT record_id, {STATUS_SQL} AS status FROM flights) USING (status)
GROUP BY 1"""


def delay_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights by calendar month and, separately, by day of week."""
    return punctuality.delay_period_counts(load_flights(spark, data_dir))


DELAY_PERIOD_COUNTS_SQL = """
SELECT period_name, count(*) AS flight_count
FROM (SELECT unnest(['MONTH_' || flight_month, 'DAY_OF_WEEK_' || day_of_week]) AS period_name
      FROM flights WHERE arr_delay > 0 OR dep_delay > 0)
GROUP BY 1"""


def top_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes per year by total minutes of arrival delay."""
    airports = read_airports(spark, table_path(data_dir, "airports"))
    return punctuality.top_delay_routes(
        load_flights(spark, data_dir), airports, count=10
    )


TOP_DELAY_ROUTES_SQL = f"""
SELECT flight_year, place, origin, dest, coalesce(o.name, '') AS origin_name,
    coalesce(d.name, '') AS dest_name, delayed_count, delay_minutes
FROM (SELECT flight_year, origin, dest, count(*) AS delayed_count,
          sum(arr_delay)::BIGINT AS delay_minutes,
          row_number() OVER (
              PARTITION BY flight_year ORDER BY sum(arr_delay) DESC, origin, dest)::INT AS place
      FROM flights WHERE arr_delay > 0 GROUP BY 1, 2, 3)
LEFT JOIN {AIRPORT_NAMES_SQL} o ON o.iata = origin
LEFT JOIN {AIRPORT_NAMES_SQL} d ON d.iata = dest
WHERE place <= 10"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of arrival delay per airport."""
    return punctuality.delay_percentiles(load_flights(spark, data_dir))


SORTED_DELAYS_SQL = (
    "SELECT dest, list_sort(list(coalesce(arr_delay, 0))) FROM flights GROUP BY 1"
)


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flights affected by each delay cause, per origin."""
    cause_aggs = punctuality.conditional_counts(
        {cause: F.col(cause) > 0 for cause in DELAY_CAUSES}
    )
    by_origin = load_flights(spark, data_dir).groupBy("origin")
    counts = by_origin.agg(F.count("*").alias("flight_count"), *cause_aggs)
    return columns.counts_to_shares(counts, DELAY_CAUSES, "flight_count")


_CAUSE_SHARES_SQL = ", ".join(
    f"{share_sql(f'{cause} > 0')} AS {cause}_share" for cause in DELAY_CAUSES
)

DELAY_CAUSE_SHARES_SQL = f"""
SELECT origin, count(*) AS flight_count, {_CAUSE_SHARES_SQL} FROM flights GROUP BY 1"""
