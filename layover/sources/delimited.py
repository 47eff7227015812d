"""Read and write unquoted delimited text: typed relations, key-value pairs and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.parsing import (
    INTEGER_TYPES,
    NULL_MARKER,
    parse_integer_fields,
    to_int,
    to_text,
)
from layover.functions.strings import split_on_last, joined, split_fields
from layover.schemas import SchemaSpec
from layover.sources.tables import is_table, open_table
from layover.sources.text import read_lines, write_lines


def parse_delimited(
    lines: DataFrame, schema: SchemaSpec, separator: str = ",", missing: str = ""
) -> DataFrame:
    """Parse each line into a row. Missing, empty and malformed fields are null; extra fields are ignored."""
    truncated_lines = lines.select(
        F.substring_index("line", separator, len(schema)).alias("line")
    )
    line = F.col("line")
    fields_df = truncated_lines.select(
        split_fields(line, separator).alias("texts"),
        parse_integer_fields(line, schema, separator, missing).alias("integers"),
    )

    def parse_field(position: int, name: str, data_type: str) -> Column:
        if data_type in INTEGER_TYPES:
            return F.col("integers")[name].alias(name)
        return (
            to_text(F.get("texts", position), missing).try_cast(data_type).alias(name)
        )

    return fields_df.select(
        *[
            parse_field(n, name, data_type)
            for n, (name, data_type) in enumerate(schema.items())
        ]
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: SchemaSpec,
    separator: str = ",",
    missing: str = "",
) -> DataFrame:
    return parse_delimited(read_lines(spark, path), schema, separator, missing)


def read_relation(
    spark: SparkSession, path: str, schema: SchemaSpec | None = None, missing: str = ""
) -> DataFrame:
    """Read a Parquet table as is, or comma-separated files with an explicit schema."""
    if is_table(spark, path):
        return open_table(spark, path)
    if not schema:
        raise ValueError(
            f"{path} is not a Parquet table, so it needs a declared layout"
        )
    return read_delimited(spark, path, schema, missing=missing)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    missing: str = NULL_MARKER,
    compression: str | None = None,
) -> None:
    """Write all columns in order, without quoting or trimming."""
    write_lines(df, joined(df.columns, separator, missing), path, compression)


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read key-value pairs split on the first tab. A line without a tab is a key with an empty value."""
    parts = F.split("line", "\t", 2)
    return read_lines(spark, path).select(
        parts[0].alias("line_key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("line_value"),
    )


def read_item_values(spark: SparkSession, path: str) -> DataFrame:
    """Read lines of the form ``item,value``. The item may be empty; the value must be an integer."""
    fields = split_fields(F.col("line"))
    lines = read_lines(spark, path).filter(F.col("line").contains(","))
    return lines.select(
        fields[0].alias("item"), to_int(F.get(fields, 1), "bigint").alias("value")
    )


def write_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write string keys and their counts as ``key<TAB>count`` lines, then read them back."""
    key_column, count_column = counts.columns
    write_delimited(counts, path, "\t")
    # Split on the last tab, because the key may itself contain tabs.
    key_text, count_text = split_on_last(F.col("line"), "\t")
    lines = read_lines(counts.sparkSession, path)
    return lines.select(
        key_text.alias(key_column), count_text.cast("long").alias(count_column)
    )
