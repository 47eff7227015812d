"""DataFrame transformations that clean and derive columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions import strings
from layover.functions.numeric import dot, rounded_ratio, squared_distance
from layover.functions.parsing import to_flag, to_int

STRING_RULES = {
    "lower": F.lower,
    "upper": F.upper,
    "trim": strings.trimmed,
    "drop_commas": strings.without_commas,
    "drop_quotes": strings.without_quotes,
    "first_character": strings.first_character,
    "base_name": strings.base_name,
}


def cast_with_defaults(df: DataFrame, defaults: Mapping[str, int | bool]) -> DataFrame:
    """Cast string columns to integers, or to booleans where the default is a boolean.

    Values that cannot be parsed as integers fall back to the column's default.
    """
    casts = {}
    for name, default in defaults.items():
        parse = to_flag if isinstance(default, bool) else to_int
        casts[name] = F.coalesce(parse(F.col(name)), F.lit(default))
    return df.withColumns(casts)


def normalize_strings(df: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Apply the named ``STRING_RULES`` to each column, in the given order."""
    cleaned = {}
    for name, rule_names in rules.items():
        cleaned[name] = F.col(name)
        for rule in rule_names:
            cleaned[name] = STRING_RULES[rule](cleaned[name])
    return df.withColumns(cleaned)


def select_csv_fields(
    df: DataFrame, column: str, positions: Sequence[int], separator: str = ","
) -> DataFrame:
    """Keep a CSV column's fields at the given 0-based positions. Missing fields become NA."""
    fields = strings.split_fields(F.col(column))
    selected = [F.get(fields, position) for position in positions]
    return df.withColumn(column, strings.joined(selected, separator))


def counts_to_shares(
    df: DataFrame, count_cols: Sequence[str], total_col: str
) -> DataFrame:
    """Replace each column in ``count_cols`` with ``<name>_share``, its ratio to ``total_col``."""
    shares = {
        f"{name}_share": rounded_ratio(F.col(name), F.col(total_col))
        for name in count_cols
    }
    return df.withColumns(shares).drop(*count_cols)


def with_vector_metrics(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add the Euclidean ``distance`` and the ``dot_product`` of two array columns."""
    a = F.col(left).cast("array<double>")
    b = F.col(right).cast("array<double>")
    return df.withColumns(
        {"distance": F.sqrt(squared_distance(a, b)), "dot_product": dot(a, b)}
    )
