"""Trimming, padding, splitting and joining of text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from layover.functions.parsing import NULL_MARKER

# Space, tab, line feed, carriage return and form feed end a word.
WORD_DELIMITERS = " \t\n\r\f"
# ASCII white space also includes the vertical tab.
ASCII_WHITESPACE = WORD_DELIMITERS + "\v"
# Trimming removes every character up to U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def zero_pad(value: Column, width: int) -> Column:
    """The value as text, filled with zeros on the left. Longer text is never cut."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def without_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def without_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('"'))


def double_quote(text: Column) -> Column:
    """The text in double quotes, with inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def first_character(text: Column) -> Column:
    return F.substring(text, 1, 1)


def base_name(url: Column) -> Column:
    """The text after the last slash, or all of it."""
    return F.substring_index(url, "/", -1)


def split_on_last(text: Column, separator: str) -> tuple[Column, Column]:
    """The text before and after its last separator."""
    after = F.substring_index(text, separator, -1)
    return F.left(text, F.length(text) - F.length(after) - len(separator)), after


def code_point_sum(text: Column) -> Column:
    """A hash of text that any tool can reproduce."""
    return F.aggregate(
        F.split(text, ""), F.lit(0).cast("long"), lambda n, c: n + F.ascii(c)
    )


def split_fields(line: Column, separator: str = ",") -> Column:
    """All fields of a line, empty ones included. Quotes mean nothing special."""
    return F.split(line, re.escape(separator))


def joined(
    columns: Iterable[Column | str], separator: str = ",", missing: str = NULL_MARKER
) -> Column:
    """Values joined into one line without quoting, with a marker in place of null."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.array_join(
        F.array(*[value.cast("string") for value in values]), separator, missing
    )


def words(text: Column) -> Column:
    """The non-empty words of a text, with case and punctuation kept."""
    return F.regexp_extract_all(text, F.lit(f"[^{WORD_DELIMITERS}]+"), 0)


def whitespace_tokens(line: Column) -> Column:
    """A line cut at ASCII white space.

    An empty line gives one empty token, and so does indentation before text. Trailing white
    space, and a line of nothing else, gives none.
    """
    content = F.rtrim(line, F.lit(ASCII_WHITESPACE))
    tokens = F.split(content, f"[{ASCII_WHITESPACE}]+")
    return F.when((content != "") | (line == ""), tokens).otherwise(F.array())
