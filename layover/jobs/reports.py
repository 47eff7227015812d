"""Flight reports over CSV files or a table. Each job writes its result as a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layover.operators import (
    arrivals,
    connections,
    graph,
    itineraries,
    lookups,
    punctuality,
)
from layover.sources.flights import read_flights, read_flights_in_order
from layover.sources.masters import read_airports, read_carriers
from layover.workspace import materialize


def carrier_punctuality(
    spark: SparkSession, flights_path: str, carriers_path: str, output_path: str
) -> DataFrame:
    """Report each carrier's name and yearly delay and cancellation rates."""
    flights = read_flights(spark, flights_path)
    carriers = read_carriers(spark, carriers_path)
    return materialize(punctuality.carrier_punctuality(flights, carriers), output_path)


def top_delay_routes(
    spark: SparkSession,
    flights_path: str,
    airports_path: str,
    output_path: str,
    count: int = 10,
) -> DataFrame:
    """List each year's routes with the most minutes of arrival delay."""
    flights = read_flights(spark, flights_path)
    airports = read_airports(spark, airports_path)
    return materialize(
        punctuality.top_delay_routes(flights, airports, count), output_path
    )


def delay_percentiles(
    spark: SparkSession, flights_path: str, output_path: str
) -> DataFrame:
    """Estimate the median and upper percentiles of arrival delay at each airport."""
    return materialize(
        punctuality.delay_percentiles(read_flights(spark, flights_path)), output_path
    )


def unlisted_codes(
    spark: SparkSession,
    flights_path: str,
    airports_path: str,
    carriers_path: str,
    output_path: str,
) -> DataFrame:
    """List the airport and carrier codes in the flight data that are missing from the master files."""
    master_tables = read_airports(spark, airports_path), read_carriers(
        spark, carriers_path
    )
    return materialize(
        lookups.find_unmatched_codes(read_flights(spark, flights_path), *master_tables),
        output_path,
    )


def delayed_arrival_runs(
    spark: SparkSession, flights_path: str, output_path: str, shortest: int = 2
) -> DataFrame:
    """Find runs of at least ``shortest`` consecutive delayed arrivals at each airport."""
    runs = arrivals.find_delayed_arrival_runs(
        read_flights_in_order(spark, flights_path), shortest
    )
    return materialize(runs, output_path)


def knock_on_delays(
    spark: SparkSession, flights_path: str, output_path: str
) -> DataFrame:
    """Count per airport how often an aircraft that arrived late also departed late."""
    return materialize(
        arrivals.count_knock_on_delays(read_flights_in_order(spark, flights_path)),
        output_path,
    )


def feasible_connections(
    spark: SparkSession,
    flights_path: str,
    output_path: str,
    shortest: int = 30,
    longest: int = 240,
) -> DataFrame:
    """Count connections per airport and date with a transfer time of ``shortest`` to ``longest`` minutes."""
    counts = connections.feasible_connections(
        read_flights(spark, flights_path), shortest, longest
    )
    return materialize(counts, output_path)


def flown_network_hops(
    spark: SparkSession, flights_path: str, output_path: str
) -> DataFrame:
    """Compute the minimum hop count between all pairs of airports over the routes that were flown."""
    return materialize(
        graph.all_pairs_hops(graph.flown_edges(read_flights(spark, flights_path))),
        output_path,
    )


def earliest_arrivals(
    spark: SparkSession,
    flights_path: str,
    origin: str,
    output_path: str,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Find the earliest arrival time and its route from an origin to every airport, per date."""
    journeys = itineraries.earliest_arrivals(
        read_flights(spark, flights_path), origin, transfer_minutes
    )
    return materialize(journeys, output_path)
