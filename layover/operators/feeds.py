"""Summaries and data quality metrics for raw flight feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.dates import flight_date
from layover.functions.parsing import NULL_MARKER, matches
from layover.operators.flights import SUMMARY_FACTS, summary_columns
from layover.schemas import DELAY_COLUMNS
from layover.sources.flights import (
    LINE_CLASSES,
    VALID,
    classify_lines,
    raw_field,
    typed_field,
    valid_lines,
)


def flight_summary(lines: DataFrame) -> DataFrame:
    """Return a flight summary for each valid line. All-digit clock times keep their raw text."""
    time_cols = {
        name: F.when(matches(raw_field(name), "[0-9]+"), raw_field(name))
        for name in ("dep_time", "arr_time")
    }
    typed_cols = {name: typed_field(name) for name in SUMMARY_FACTS}
    return (
        valid_lines(lines)
        .withColumns({**time_cols, **typed_cols})
        .select(*summary_columns())
    )


def feed_quality(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by class, valid lines with unparseable delays, and date range."""
    line_class = F.col("line_class")
    is_valid = line_class == VALID
    invalid_arr_delay, invalid_dep_delay = (
        (raw_field(name) != NULL_MARKER) & typed_field(name).isNull()
        for name in DELAY_COLUMNS
    )
    date = F.when(is_valid, flight_date())
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.count_if(line_class == name).alias(f"{name}_lines")
                for name in LINE_CLASSES
            ],
            F.count_if(is_valid & (invalid_arr_delay | invalid_dep_delay)).alias(
                "unreadable_delay_lines"
            ),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )
