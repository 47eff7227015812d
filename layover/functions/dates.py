"""Flight date and time expressions. Times are kept as HHmm integers because midnight is 2400."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layover.functions.numeric import integer_divide
from layover.functions.strings import zero_pad

FIRST_YEAR, LAST_YEAR = 1900, 2099
MINUTES_PER_DAY = 24 * 60
# With no known duration, assume local arrival is 4 hours before to 20 hours after local departure.
ASSUMED_FLIGHT_MINUTES = 8 * 60


def make_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if it is invalid or outside 1900-2099."""
    is_valid_month = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        is_valid_month,
        F.when(day.between(1, days_in_month), F.make_date(year, month, day)),
    )


def flight_date() -> Column:
    return F.make_date("flight_year", "flight_month", "day_of_month")


def day_key() -> Column:
    """Return the flight date as a yyyyMMdd integer."""
    year = F.col("flight_year").cast("long")
    return year * 10000 + F.col("flight_month") * 100 + F.col("day_of_month")


def format_flight_date() -> Column:
    """Format the flight date as MM/dd/yyyy."""
    month = zero_pad(F.col("flight_month"), 2)
    day = zero_pad(F.col("day_of_month"), 2)
    return F.concat_ws("/", month, day, zero_pad(F.col("flight_year"), 4))


def clock_text(time: Column) -> Column:
    """Format a clock time as a zero-padded HHmm string."""
    return zero_pad(time, 4)


def clock_time_to_minutes(time: Column) -> Column:
    """Convert an HHmm time to minutes since midnight, or null if it is invalid."""
    return F.when(
        time.between(0, 2400) & (time % 100 < 60),
        integer_divide(time, 100) * 60 + time % 100,
    )


def flight_date_epoch_minutes() -> Column:
    """Return the start of the flight date in minutes since the Unix epoch."""
    return F.unix_date(flight_date()).cast("long") * MINUTES_PER_DAY


def _align_to_nearest_day(clock_minutes: Column, expected: Column) -> Column:
    """Shift ``clock_minutes`` by whole days to be as close as possible to ``expected``."""
    return clock_minutes + MINUTES_PER_DAY * F.zeroifnull(
        F.floor((expected - clock_minutes) / MINUTES_PER_DAY + 0.5)
    )


def departure_minutes() -> Column:
    """Return the departure in minutes from the start of the flight date; negative for the prior day.

    The scheduled time plus ``dep_delay`` determines the day, and also the time if ``dep_time`` is
    missing or invalid. If the delay is null, departure is assumed to be within 12 hours of schedule.
    """
    scheduled = clock_time_to_minutes(F.col("sched_dep_time"))
    delay = F.col("dep_delay")
    actual = clock_time_to_minutes(F.col("dep_time"))
    return F.coalesce(
        _align_to_nearest_day(actual, scheduled + F.zeroifnull(delay)),
        scheduled + delay,
    )


def arrival_minutes() -> Column:
    """Return the arrival in minutes from the start of the flight date, in destination local time.

    Departure plus elapsed time determines only the day, not the exact time, because the two
    airports may be in different time zones.
    """
    departure = F.coalesce(
        departure_minutes(), clock_time_to_minutes(F.col("sched_dep_time"))
    )
    duration = F.coalesce("elapsed", "sched_elapsed", F.lit(ASSUMED_FLIGHT_MINUTES))
    return _align_to_nearest_day(
        clock_time_to_minutes(F.col("arr_time")), departure + duration
    )


def time_key(time: Column) -> Column:
    """Build a sortable yyyyMMddHHmm key, using the flight date even for times after midnight."""
    return F.concat(zero_pad(day_key(), 8), clock_text(time))


def reverse_weekday() -> Column:
    """Return the reversed weekday index, from 0 for Sunday to 6 for Monday."""
    return 7 - F.col("day_of_week")
