"""Line, token and word counts over plain text."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from layover.functions.strings import WORD_DELIMITERS
from layover.jobs import text as jobs
from layover.operators import counting
from layover.operators.user_functions import flat_map
from layover.plans.sql import TEXT_WORDS_SQL
from layover.plans.tables import load_lines, table_path
from layover.sources.delimited import read_key_values
from layover.sources.text import read_numbered_lines
from layover.workspace import scratch_path


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct line."""
    output_path = scratch_path(spark, "line-counts")
    return jobs.line_count(spark, table_path(data_dir, "text_lines"), output_path)


LINE_COUNT_SQL = "SELECT line, count(*) AS occurrences FROM text_lines GROUP BY 1"


def alnum_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each alphanumeric line that contains at least one digit."""
    output_path = scratch_path(spark, "code-counts")
    return jobs.alnum_line_count(spark, table_path(data_dir, "text_lines"), output_path)


ALNUM_LINE_COUNT_SQL = r"""
SELECT line, count(*) AS occurrences FROM text_lines
WHERE regexp_full_match(line, '[\p{L}\p{Nd}]+') AND regexp_matches(line, '\p{Nd}') GROUP BY 1"""


def first_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by their lowercased first character."""
    output_path = scratch_path(spark, "letter-counts")
    return jobs.first_letter_counts(
        spark, table_path(data_dir, "text_lines"), output_path
    )


# The dotted capital I is the only letter that lowercases to two code points; DuckDB returns one.
FIRST_LETTER_COUNTS_SQL = """
SELECT CASE WHEN line[1] = chr(304) THEN 'i' || chr(775) ELSE lower(line[1]) END AS first_letter,
    count(*) AS occurrences
FROM text_lines WHERE line <> '' GROUP BY 1"""


def regex_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines on whitespace and count the occurrences of each token."""
    output_path = scratch_path(spark, "token-counts")
    return jobs.token_count(spark, table_path(data_dir, "text_lines"), output_path)


REGEX_TOKEN_COUNT_SQL = r"""
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\v\f\r]+')) AS token FROM text_lines
      UNION ALL
      SELECT '' FROM text_lines
      WHERE line = '' OR regexp_matches(line, '^[ \t\n\v\f\r]+[^ \t\n\v\f\r]'))
GROUP BY 1"""


def key_value_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into a key and a value on the first tab."""
    return read_key_values(spark, table_path(data_dir, "text_lines"))


KEY_VALUE_SCAN_SQL = """
SELECT split_part(line, chr(9), 1) AS line_key, substr(line, length(line_key) + 2) AS line_value
FROM text_lines"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.2% of the text, with approximate counts."""
    return counting.frequent_words(
        load_lines(spark, data_dir, "text_lines"), share=0.002
    )


EXACT_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS occurrences FROM {TEXT_WORDS_SQL} GROUP BY 1"
)


def _tokenize_with_offsets(line: str) -> Iterator[tuple[int, str]]:
    return (
        (match.start(), match[0])
        for match in re.finditer(f"[^{WORD_DELIMITERS}]+", line)
    )


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its line ID and character offset, as in a positional index."""
    lines = read_numbered_lines(spark, table_path(data_dir, "text_lines"))
    return flat_map(
        lines.select("line_id", "line"),
        "line",
        _tokenize_with_offsets,
        "start int, word string",
    )


WORD_POSITIONS_SQL = r"""
SELECT line_id,
    (sum(length(run)) OVER (PARTITION BY line_id ORDER BY n) - length(run))::INT AS start,
    run AS word
FROM (SELECT line_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS n
      FROM (SELECT line_id, regexp_extract_all(line, '[ \t\n\r\f]+|[^ \t\n\r\f]+') AS runs
            FROM text_lines))
QUALIFY regexp_matches(run, '^[^ \t\n\r\f]')"""
