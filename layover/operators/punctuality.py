"""Flight punctuality metrics. Each is a single aggregation with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.delays import (
    DELAY_STATUSES,
    is_arrival_delayed,
    is_departure_delayed,
    delay_or_zero,
    status,
)
from layover.functions.strings import zero_pad
from layover.operators.columns import counts_to_shares
from layover.operators.lookups import (
    normalize_code,
    with_airport_names,
    with_carrier_name,
)
from layover.operators.relational import top_per_group

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _outcome_conditions() -> dict[str, Column]:
    return {
        "arr_on_time": ~is_arrival_delayed(),
        "arr_delayed": is_arrival_delayed(),
        "dep_on_time": ~is_departure_delayed(),
        "dep_delayed": is_departure_delayed(),
        "cancelled": F.col("cancelled") == 1,
        "diverted": F.col("diverted") == 1,
    }


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build an aliased ``count_if`` expression for each condition."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _aggregate_shares(
    flights: DataFrame, keys: Sequence[str], outcomes: Mapping[str, Column]
) -> DataFrame:
    counts = flights.groupBy(*keys).agg(
        F.count("*").alias("flight_count"), *conditional_counts(outcomes)
    )
    return counts_to_shares(counts, list(outcomes), "flight_count")


def monthly_punctuality(flights: DataFrame) -> DataFrame:
    """Compute the shares of on-time, delayed, cancelled and diverted flights per calendar month."""
    shares = _aggregate_shares(flights, ["flight_month"], _outcome_conditions())
    return shares.withColumn("flight_month", zero_pad(F.col("flight_month"), 2))


def carrier_punctuality(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute the shares of delayed and cancelled flights per carrier and year, with carrier names."""
    outcomes = _outcome_conditions()
    metrics = {
        name: outcomes[name] for name in ("arr_delayed", "dep_delayed", "cancelled")
    }
    keyed = flights.withColumn("carrier_key", normalize_code(F.col("carrier")))
    keys = ["carrier_key", "flight_year"]
    enriched = with_carrier_name(
        _aggregate_shares(keyed, keys, metrics), carriers, "carrier_key"
    )
    return enriched.select(
        *keys, "carrier_name", "flight_count", *[f"{name}_share" for name in metrics]
    )


def status_conditions() -> dict[str, Column]:
    flight_status = status()
    return {name: flight_status == name for name in DELAY_STATUSES}


def delay_period_conditions() -> dict[str, Column]:
    """Build a predicate matching delayed flights for each month and each day of the week."""
    is_delayed = is_departure_delayed() | is_arrival_delayed()
    month = F.col("flight_month")
    weekday = F.col("day_of_week")
    month_conditions = {
        f"MONTH_{number}": (month == number) & is_delayed for number in range(1, 13)
    }
    weekday_conditions = {
        f"DAY_OF_WEEK_{number}": (weekday == number) & is_delayed
        for number in range(1, 8)
    }
    return month_conditions | weekday_conditions


def _count_by_condition(
    flights: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    counts = flights.agg(*conditional_counts(conditions))
    return counts.unpivot([], list(conditions), label_col, "flight_count")


def status_counts(flights: DataFrame) -> DataFrame:
    """Count flights for each of the four delay statuses, including zero counts."""
    return _count_by_condition(flights, status_conditions(), "status")


def delay_period_counts(flights: DataFrame) -> DataFrame:
    """Count delayed flights by month and, separately, by day of week, omitting zero counts."""
    counts = _count_by_condition(flights, delay_period_conditions(), "period_name")
    return counts.filter(F.col("flight_count") > 0)


def top_delay_routes(
    flights: DataFrame, airports: DataFrame, count: int = 10
) -> DataFrame:
    """Return each year's top ``count`` routes by total arrival delay minutes, with airport names."""
    routes = (
        flights.filter(F.col("arr_delay") > 0)
        .groupBy("flight_year", "origin", "dest")
        .agg(
            F.count("*").alias("delayed_count"),
            F.sum("arr_delay").alias("delay_minutes"),
        )
    )
    order = [F.desc("delay_minutes"), "origin", "dest"]
    top_routes = top_per_group(routes, ["flight_year"], order, count)
    return with_airport_names(top_routes, airports).select(
        "flight_year",
        "place",
        "origin",
        "dest",
        "origin_name",
        "dest_name",
        "delayed_count",
        "delay_minutes",
    )


def delay_percentiles(flights: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate arrival delay ``PERCENTILES`` per destination airport using mergeable sketches."""
    accuracy = int(1 / rank_error)
    estimates = F.percentile_approx(
        delay_or_zero("arr_delay"), list(PERCENTILES.values()), accuracy
    )
    airport_stats = flights.groupBy("dest").agg(
        F.count("*").alias("flight_count"), estimates.alias("estimates")
    )
    percentile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return airport_stats.select("dest", "flight_count", *percentile_cols)
