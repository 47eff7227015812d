"""Read training samples (features, then a label) and unlabelled samples from delimited lines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.parsing import DECIMAL_PATTERN, matches
from layover.functions.strings import split_fields, without_quotes
from layover.sources.tables import is_table, read_table
from layover.sources.text import read_numbered_lines, scan_blocks

SAMPLE_TABLE_SCHEMA = {
    "line_id": "bigint",
    "data_set": "string",
    "file_name": "string",
    "line": "string",
}


@dataclass(frozen=True)
class SampleFormat:
    """The delimited line format of a dataset."""

    name: str
    separator: str
    feature_count: int
    numeric_features: bool = False
    numeric_label: bool = False
    quoted_label: bool = False

    def _pattern(self, with_label: bool) -> str:
        any_text = f"[^{self.separator}]*"
        feature = DECIMAL_PATTERN if self.numeric_features else any_text
        features = (
            f"{feature}(?:{self.separator}{feature}){{{self.feature_count - 1}}}+"
        )
        label = DECIMAL_PATTERN if self.numeric_label else any_text
        return f"{features}{self.separator}{label}" if with_label else features

    def is_probe(self, line: Column) -> Column:
        return matches(line, self._pattern(with_label=False))

    def is_sample(self, line: Column) -> Column:
        return matches(line, self._pattern(with_label=True)) & (self.label(line) != "")

    def features(self, line: Column) -> Column:
        raw_features = F.slice(
            split_fields(line, self.separator), 1, self.feature_count
        )
        return (
            raw_features.try_cast("array<double>")
            if self.numeric_features
            else raw_features
        )

    def label(self, line: Column) -> Column:
        raw_label = F.substring_index(line, self.separator, -1)
        return without_quotes(raw_label) if self.quoted_label else raw_label


MEASURES = SampleFormat("measures", " ", 4, numeric_features=True, quoted_label=True)
TRAITS = SampleFormat("traits", ",", 6)
YIELDS = SampleFormat("yields", ",", 4, numeric_features=True, numeric_label=True)
FORMATS = {
    sample_format.name: sample_format for sample_format in (MEASURES, TRAITS, YIELDS)
}


def read_sample_lines(
    spark: SparkSession, path: str, data_set: str | None, numbered: bool = True
) -> DataFrame:
    """Read the lines of one dataset. For a table, read all of its datasets if none is specified.

    Numbering lines from text files requires an extra pass, so it is done only if ``numbered`` is true.
    """
    if is_table(spark, path):
        lines = read_table(spark, path, SAMPLE_TABLE_SCHEMA, optional=["file_name"])
        return lines.filter(F.col("data_set") == data_set) if data_set else lines
    if data_set is None:
        raise ValueError(f"say which data set {path} holds: {', '.join(FORMATS)}")
    if numbered:
        lines = read_numbered_lines(spark, path)
    else:
        lines = scan_blocks(spark, path).withColumn("line_id", F.lit(None).cast("long"))
    return lines.withColumn("data_set", F.lit(data_set)).select(*SAMPLE_TABLE_SCHEMA)


def read_samples(
    spark: SparkSession, path: str, sample_format: SampleFormat, numbered: bool = True
) -> DataFrame:
    """Read valid labelled samples as ``line_id``, ``file_name``, ``features`` and ``label``."""
    line = F.col("line")
    label = sample_format.label(line).try_cast(
        "double" if sample_format.numeric_label else "string"
    )
    lines = read_sample_lines(spark, path, sample_format.name, numbered)
    return lines.filter(sample_format.is_sample(line)).select(
        "line_id",
        "file_name",
        sample_format.features(line).alias("features"),
        label.alias("label"),
    )


def parse_unlabelled_samples(
    lines: DataFrame, sample_format: SampleFormat
) -> DataFrame:
    """Return ``line_id``, ``line`` and ``features`` for each valid unlabelled line."""
    line = F.col("line")
    valid_lines = lines.filter(sample_format.is_probe(line))
    return valid_lines.select(
        "line_id", line, sample_format.features(line).alias("features")
    )


def read_unlabelled_samples(
    spark: SparkSession, path: str, sample_format: SampleFormat
) -> DataFrame:
    return parse_unlabelled_samples(
        read_sample_lines(spark, path, sample_format.name), sample_format
    )


def validate_samples(
    lines: DataFrame, formats: Mapping[str, SampleFormat] = FORMATS
) -> DataFrame:
    """Parse each line using the format of its ``data_set``, adding ``numeric_features`` or
    ``text_features``, the ``label`` as a string, and ``is_valid``."""
    line = F.col("line")

    def select_by_data_set(
        expressions: Mapping[str, Column], default: Column
    ) -> Column:
        branches = [
            F.when(F.col("data_set") == name, expression)
            for name, expression in expressions.items()
        ]
        return F.coalesce(*branches, default)

    def parse_features(numeric: bool, dtype: str) -> Column:
        expressions = {
            name: fmt.features(line)
            for name, fmt in formats.items()
            if fmt.numeric_features == numeric
        }
        return select_by_data_set(expressions, F.lit(None).cast(dtype))

    validity_checks = {
        name: sample_format.is_sample(line) for name, sample_format in formats.items()
    }
    labels = {
        name: sample_format.label(line) for name, sample_format in formats.items()
    }
    return lines.withColumns(
        {
            "numeric_features": parse_features(True, "array<double>"),
            "text_features": parse_features(False, "array<string>"),
            "label": select_by_data_set(labels, F.lit(None)),
            "is_valid": select_by_data_set(validity_checks, F.lit(False)),
        }
    )
