"""Counting jobs over text files. Each writes lines with a tab-separated key and count."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from layover.functions.strings import whitespace_tokens
from layover.operators import counting
from layover.operators.user_functions import make_array_udf
from layover.sources.delimited import write_counts
from layover.sources.text import read_lines


def word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count occurrences of each word, preserving case and punctuation."""
    return write_counts(counting.word_count(read_lines(spark, input_path)), output_path)


def line_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count occurrences of each distinct line."""
    return write_counts(counting.line_count(read_lines(spark, input_path)), output_path)


def alnum_line_count(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count occurrences of each alphanumeric line that contains at least one digit."""
    counts = counting.line_count(read_lines(spark, input_path))
    return write_counts(counting.filter_alnum_keys(counts), output_path)


def first_letter_counts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write line counts to the ``lines`` subdirectory and first-character counts to ``letters``."""
    counts = line_count(spark, input_path, f"{output_path}/lines")
    return write_counts(counting.first_letter_counts(counts), f"{output_path}/letters")


def token_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer: Callable[[str], Iterable[str]] | None = None,
) -> DataFrame:
    """Count the tokens that ``tokenizer`` emits for each line, splitting on whitespace by default."""
    tokenize = make_array_udf(tokenizer) if tokenizer else whitespace_tokens
    return write_counts(
        counting.token_count(read_lines(spark, input_path), tokenize), output_path
    )
