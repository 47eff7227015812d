"""Strict parsers for string fields. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.schemas import SchemaSpec, to_ddl

INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]{1,9}(?:\.[0-9]+)?"
NULL_MARKER = "NA"
INTEGER_TYPES = ("int", "bigint")


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_int(text: Column, kind: str = "int") -> Column:
    """Parse ASCII digits with an optional sign. Overflow, ``' 7'`` and ``'1.5'`` all return null."""
    return F.when(matches(text, INTEGER), text.try_cast(kind))


def to_flag(text: Column) -> Column:
    """Parse a boolean flag: true for the integer 1, false for any other integer, otherwise null."""
    return to_int(text) == 1


def to_text(text: Column, missing: str = NULL_MARKER) -> Column:
    """Return the string unchanged, or null if it is empty or equals the ``missing`` marker."""
    return F.when(~text.isin("", missing), text)


def parse_integer_fields(
    line: Column, schema: SchemaSpec, separator: str = ",", missing: str = NULL_MARKER
) -> Column:
    """Parse a line's integer fields into a struct. Matches ``to_int`` but is several times faster.

    Spark's CSV parser differs only in accepting non-ASCII digits, NUL as a quote and U+FEFF as a
    byte order mark, so those are masked first. The struct's string fields must therefore not be used.
    """
    is_safe_ascii = (F.length(line) == F.octet_length(line)) & ~line.contains("\0")
    sanitized = F.when(is_safe_ascii, line).otherwise(
        F.regexp_replace(line, r"[\x00﻿\p{Nd}&&[^0-9]]", "x")
    )
    field_types = {
        name: dtype if dtype in INTEGER_TYPES else "string"
        for name, dtype in schema.items()
    }
    return F.from_csv(
        sanitized,
        to_ddl(field_types),
        {"sep": separator, "quote": "", "nullValue": missing},
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, which would split a line again
    for every field tested. Filters on a generator's output cannot be pushed below it.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased_columns))))
