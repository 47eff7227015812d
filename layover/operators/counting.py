"""Word, token and line counts. Map-side partial aggregation limits skew from hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.parsing import matches
from layover.functions.strings import first_character, whitespace_tokens, words

Tokenizer = Callable[[Column], Column]

# The error of a frequent-items sketch tracking n items is at most this factor * input size / n.
SKETCH_ERROR_FACTOR = 4
# Per-task sketches are merged into this many groups before the final merge.
SKETCH_GROUPS = 64


def _count_occurrences(keys: DataFrame) -> DataFrame:
    return keys.groupBy(*keys.columns).agg(F.count("*").alias("occurrences"))


def token_count(
    lines: DataFrame, tokenizer: Tokenizer = whitespace_tokens
) -> DataFrame:
    """Count occurrences of each ``token``. ``tokenizer`` maps a line to an array of tokens."""
    return _count_occurrences(
        lines.select(F.explode(tokenizer(F.col("line"))).alias("token"))
    )


def word_count(lines: DataFrame) -> DataFrame:
    return token_count(lines, words).withColumnRenamed("token", "word")


def line_count(lines: DataFrame) -> DataFrame:
    """Count occurrences of each distinct line, including empty lines."""
    return _count_occurrences(lines.select("line"))


def filter_alnum_keys(line_counts: DataFrame) -> DataFrame:
    """Keep lines that contain only Unicode letters and digits, with at least one digit.

    Spark pushes this filter below the aggregation.
    """
    return line_counts.filter(matches(F.col("line"), r"\p{L}*+\p{Nd}[\p{L}\p{Nd}]*+"))


def first_letter_counts(line_counts: DataFrame) -> DataFrame:
    """Sum the counts of non-empty lines by lowercased first character."""
    letter = F.lower(first_character(F.col("line"))).alias("first_letter")
    by_letter = line_counts.filter(F.col("line") != "").groupBy(letter)
    return by_letter.agg(F.sum("occurrences").alias("occurrences"))


def document_word_count(documents: DataFrame) -> DataFrame:
    """Count the total ``occurrences`` and document frequency (``entry_count``) of words in ``text``.

    Each document emits both its full and its deduplicated word list, so a single aggregation
    computes both counts without needing a document ID.
    """
    tokenized = documents.select(words(F.col("text")).alias("words"))
    word_lists = F.posexplode(F.array("words", F.array_distinct("words"))).alias(
        "is_distinct", "listing"
    )
    return (
        tokenized.select(word_lists)
        .select("is_distinct", F.explode("listing").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("is_distinct") == 0).alias("occurrences"),
            F.count_if(F.col("is_distinct") == 1).alias("entry_count"),
        )
    )


def frequent_words(
    lines: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return every word with a relative frequency of at least ``share``, with a count ``estimate``.

    Estimates are off by at most ``error * total_words``, so no word with a frequency below
    ``share - 2 * error`` is reported. Only fixed-size sketches are shuffled, regardless of
    vocabulary size.
    """
    if not 0 < 2 * error < share:
        raise ValueError("the error must be positive and less than half the share")
    max_tracked = F.lit(math.ceil(SKETCH_ERROR_FACTOR / error))
    max_results = F.lit(math.ceil(1 / (share - 2 * error)))
    group = (F.spark_partition_id() % SKETCH_GROUPS).alias("group")
    merged = (
        lines.select(group, "line")
        .select("group", F.explode(words(F.col("line"))).alias("word"))
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("total_words"),
        )
        # Group by a constant to handle empty input, because Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("total_words").alias("total_words"),
        )
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return merged.select(
        F.inline(top_words).alias("word", "estimate"), "total_words"
    ).filter(F.col("estimate") >= (share - error) * F.col("total_words"))
