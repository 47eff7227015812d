"""Flight delay classification. A null delay is treated as 0 and counts as on time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four delay statuses, also used as the names of the outputs that flights are routed to.
DELAY_STATUSES = (
    "OnTimeDepOnTimeArr",
    "DelayedDepOnTimeArr",
    "OnTimeDepDelayedArr",
    "DelayedDepDelayedArr",
)


def delay_or_zero(delay: Column | str) -> Column:
    return F.coalesce(delay, F.lit(0))


def is_departure_delayed() -> Column:
    return delay_or_zero("dep_delay") > 0


def is_arrival_delayed() -> Column:
    return delay_or_zero("arr_delay") > 0


def status() -> Column:
    """Classify the flight as one of ``DELAY_STATUSES``."""
    on_time, departure_only, arrival_only, both_delayed = DELAY_STATUSES
    departure_delayed = is_departure_delayed()
    arrival_delayed = is_arrival_delayed()
    return (
        F.when(departure_delayed & arrival_delayed, both_delayed)
        .when(departure_delayed, departure_only)
        .when(arrival_delayed, arrival_only)
        .otherwise(on_time)
    )
