"""Parse nine-field course enrolment CSV lines, and read and write their daily extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.functions.dates import make_valid_date
from layover.functions.parsing import matches, with_columns_no_pushdown
from layover.functions.strings import joined, double_quote, split_fields, trimmed
from layover.schemas import ENROLMENT_SCHEMA, to_ddl
from layover.sources.delimited import parse_delimited
from layover.sources.quarantine import REJECTED_LINE_SCHEMA
from layover.sources.versions import VersionStore

EXTRACT_SCHEMA = {
    "select_date": "date",
    "uid": "string",
    "term_id": "string",
    "course_id": "string",
    "select_year": "int",
    "select_month": "int",
    "select_day": "int",
}


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        lines, fields=split_fields(F.rtrim("line", F.lit(",")))
    )


def filter_field_count(
    lines: DataFrame, expected_count: int = len(ENROLMENT_SCHEMA)
) -> DataFrame:
    """Keep lines with exactly ``expected_count`` ``fields``, ignoring trailing empty fields."""
    return _with_fields(lines).filter(F.size("fields") == expected_count)


def _field(name: str) -> Column:
    return F.get("fields", list(ENROLMENT_SCHEMA).index(name))


def parse_enrolments(lines: DataFrame) -> DataFrame:
    """Parse valid lines into nine columns of unmodified strings."""
    return filter_field_count(lines).select(
        *[_field(name).alias(name) for name in ENROLMENT_SCHEMA]
    )


def parse_table_rows(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into table rows without validation. Empty fields become null."""
    return parse_delimited(lines.filter(trimmed(F.col("line")) != ""), ENROLMENT_SCHEMA)


def _with_extract_day(lines: DataFrame) -> DataFrame:
    """Add the ``day`` partition column for valid lines and a rejection ``reason`` for invalid ones."""
    raw_date = _field("select_date")
    year, month, day = (
        F.get(F.split(raw_date, "-"), part).try_cast("int") for part in range(3)
    )
    has_expected_field_count = F.size("fields") == len(ENROLMENT_SCHEMA)
    is_iso_date = matches(raw_date, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    parsed = with_columns_no_pushdown(
        _with_fields(lines),
        day=F.when(
            has_expected_field_count & is_iso_date, make_valid_date(year, month, day)
        ),
    )
    reason = F.when(~has_expected_field_count, "wrong_width").when(
        F.col("day").isNull(), "bad_date"
    )
    return parsed.withColumn("reason", reason)


def write_daily_extracts(lines: DataFrame, path: str, quarantine_path: str) -> None:
    """Write a new version with one CSV partition, ``day=<date>``, for each day in the input.

    Rejected lines still contain personal data, so they are quarantined separately from the extracts.
    """
    parsed = _with_extract_day(lines)
    with VersionStore(lines.sparkSession, quarantine_path).writing() as version_path:
        parsed.filter(F.col("day").isNull()).select(
            *REJECTED_LINE_SCHEMA
        ).write.parquet(version_path)
    quoted_fields = [
        double_quote(_field(name))
        for name in EXTRACT_SCHEMA
        if name in ENROLMENT_SCHEMA
    ]
    csv_line = joined(
        [*quoted_fields, F.year("day"), F.month("day"), F.dayofmonth("day")]
    )
    extract_rows = parsed.dropna(subset="day").select(
        F.col("day").cast("string"), csv_line
    )
    with VersionStore(lines.sparkSession, path).writing() as version_path:
        # Rebalance to write each small partition as one file and split large ones across tasks.
        extract_rows.hint("rebalance", "day").write.partitionBy("day").text(
            version_path
        )


def daily_extract_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each day to its partition directory in the latest version that contains it."""
    return {
        partition_dir.removeprefix("day="): f"{version_path}/{partition_dir}"
        for version_path in VersionStore(spark, path).complete().values()
        for partition_dir in StorageDirectory(spark, version_path).find("day=[0-9]*")
    }


def read_daily_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest extract for every day. Empty IDs become null."""
    partition_paths = list(daily_extract_folders(spark, path).values())
    return spark.read.schema(to_ddl(EXTRACT_SCHEMA)).csv(partition_paths, escape='"')
