"""Read flight CSV files: 29 unquoted fields per line, ``NA`` for missing values, headers on any line."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.dates import make_valid_date
from layover.functions.delays import delay_or_zero
from layover.functions.parsing import (
    parse_integer_fields,
    to_text,
    with_columns_no_pushdown,
)
from layover.functions.strings import joined, split_fields, without_commas
from layover.schemas import (
    CALENDAR_COLUMNS,
    DELAY_COLUMNS,
    DELAY_RECORD_SCHEMA,
    FLIGHT_SCHEMA,
    FLIGHT_KEY,
    FLIGHT_TABLE_SCHEMA,
    ROUTE_COLUMNS,
)
from layover.sources.delimited import read_key_values
from layover.sources.headers import drop_headers, is_header
from layover.sources.keyed_table import KeyedTable
from layover.sources.tables import is_table, read_table
from layover.sources.text import read_lines, read_ordered_lines

# Each line is assigned the first class it matches.
LINE_CLASSES = ("empty", "header", "wrong_width", "bad_date", "valid")
EMPTY, HEADER, WRONG_WIDTH, BAD_DATE, VALID = LINE_CLASSES

# Field order of a delay record serialized as a text line.
DELAY_LINE_COLUMNS = (
    "flight_month",
    "day_of_week",
    "flight_year",
    "day_of_month",
    "arr_delay",
    "dep_delay",
    "origin",
    "dest",
    "carrier",
)

_FIELD_POSITIONS = {name: position for position, name in enumerate(FLIGHT_SCHEMA)}


def raw_field(name: str) -> Column:
    """Extract a field from a valid line as an unmodified string."""
    return F.substring_index(
        F.substring_index("line", ",", _FIELD_POSITIONS[name] + 1), ",", -1
    )


def typed_field(name: str) -> Column:
    """Extract a field from a classified, valid line as its schema type; null if missing or malformed."""
    return (
        F.col(f"integers.{name}")
        if FLIGHT_SCHEMA[name] == "int"
        else to_text(raw_field(name))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``integers``, the four calendar columns and ``line_class`` to raw lines.

    A valid line has 29 fields and starts with a valid date and a weekday from 1 to 7.
    """
    line = F.col("line")
    comma_count = F.octet_length(line) - F.octet_length(without_commas(line))
    integers = F.when(
        comma_count == len(FLIGHT_SCHEMA) - 1, parse_integer_fields(line, FLIGHT_SCHEMA)
    )
    calendar_columns = {name: typed_field(name) for name in CALENDAR_COLUMNS}
    year, month, day, weekday = calendar_columns.values()
    line_class = (
        F.when(
            make_valid_date(year, month, day).isNotNull() & weekday.between(1, 7), VALID
        )
        .when(line == "", EMPTY)
        .when(is_header(line, "flights"), HEADER)
        .when(F.col("integers").isNull(), WRONG_WIDTH)
        .otherwise(BAD_DATE)
    )
    parsed = with_columns_no_pushdown(lines, integers=integers)
    return parsed.withColumns({**calendar_columns, "line_class": line_class})


def valid_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).filter(F.col("line_class") == VALID)


def rejection_reason() -> Column:
    """Return a classified line's ``line_class``, or null if the line is valid."""
    return F.nullif(F.col("line_class"), F.lit(VALID))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, excluding headers, with their rejection ``reason``."""
    classified = classify_lines(drop_headers(lines, "flights"))
    return classified.select(*lines.columns, rejection_reason().alias("reason")).dropna(
        subset="reason"
    )


def parse_flights(
    lines: DataFrame,
    fields: Iterable[str] = tuple(FLIGHT_SCHEMA),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse valid lines into typed columns, preceded by the input columns listed in ``keep``."""
    return valid_lines(lines).select(
        *keep, *[typed_field(name).alias(name) for name in fields]
    )


def parse_delay_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid lines into delay records. Unparseable delays default to 0 and codes are unmodified."""
    return valid_lines(lines).select(
        *keep,
        *CALENDAR_COLUMNS,
        *[delay_or_zero(typed_field(name)).alias(name) for name in DELAY_COLUMNS],
        *[raw_field(name).alias(name) for name in ROUTE_COLUMNS],
    )


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read ``record_id`` and the 29 fields from CSV files, a table or a merged flight history.

    ``record_id`` reflects record order only when the source is a regular table.
    """
    if is_table(spark, path):
        history = KeyedTable(spark, path, FLIGHT_KEY)
        if history.exists():
            return history.read().select(
                F.xxhash64(joined(FLIGHT_KEY)).alias("record_id"), *FLIGHT_SCHEMA
            )
        return read_table(spark, path, FLIGHT_TABLE_SCHEMA)
    lines = read_lines(spark, path).withColumn(
        "record_id", F.monotonically_increasing_id()
    )
    return parse_flights(lines, keep=["record_id"])


def read_flights_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read flights with their full ``line`` and a ``record_id`` that preserves source order."""
    if is_table(spark, path):
        return read_flights(spark, path).withColumn("line", joined(FLIGHT_SCHEMA))
    lines = read_ordered_lines(spark, path).withColumnRenamed("line_id", "record_id")
    return parse_flights(lines, keep=["record_id", "line"])


def read_keyed_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated key/flight lines as ``line_key``, a unique ``record_id`` and the 29 fields."""
    pairs = read_key_values(spark, path).withColumnRenamed("line_value", "line")
    lines = pairs.withColumn("record_id", F.monotonically_increasing_id())
    return parse_flights(lines, keep=["line_key", "record_id"])


def format_delay_line() -> Column:
    """Format a delay record as a text line."""
    return joined(DELAY_LINE_COLUMNS)


def parse_delay_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line``, as produced by ``format_delay_line``, with the parsed delay record columns."""
    fields = split_fields(F.col("line"))
    columns = {
        name: fields[DELAY_LINE_COLUMNS.index(name)].cast(dtype)
        for name, dtype in DELAY_RECORD_SCHEMA.items()
    }
    return lines.withColumns(columns).drop("line")
