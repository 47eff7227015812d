"""Look up airport and carrier names in the dimension tables (master files).

Each table is first deduplicated to its last line per code, so duplicate codes never fan out a join.
The joins have no hints: Spark broadcasts a table when its files are small and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.strings import trimmed, without_commas
from layover.operators.flights import delay_records

UNKNOWN_CARRIER = "UNKNOWN"


def normalize_code(code: Column) -> Column:
    """Trim and lowercase a code."""
    return F.lower(trimmed(code))


def _build_name_lookup(dimension: DataFrame, code: Column, name: Column) -> DataFrame:
    return dimension.groupBy(code.alias("_code")).agg(
        F.max_by(name, "line_id").alias("_name")
    )


def _with_name(
    df: DataFrame, lookup: DataFrame, join_key: Column, output_col: str, default: str
) -> DataFrame:
    joined = df.join(lookup, join_key == F.col("_code"), "left")
    return joined.withColumn(output_col, F.coalesce("_name", F.lit(default))).drop(
        "_code", "_name"
    )


def with_carrier_name(
    df: DataFrame, carriers: DataFrame, code_col: str = "carrier"
) -> DataFrame:
    """Add the uppercase ``carrier_name``, matching codes regardless of case and padding."""
    lookup = _build_name_lookup(
        carriers, normalize_code(F.col("code")), F.upper(trimmed(F.col("description")))
    )
    return _with_name(
        df, lookup, normalize_code(F.col(code_col)), "carrier_name", UNKNOWN_CARRIER
    )


def with_airport_names(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_name`` and ``dest_name`` with commas removed. Unmatched codes get an empty string."""
    lookup = _build_name_lookup(
        airports, F.col("iata"), without_commas(F.col("airport"))
    )
    for code_col in ("origin", "dest"):
        df = _with_name(df, lookup, F.col(code_col), f"{code_col}_name", "")
    return df


def join_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return delay records enriched with the carrier name."""
    return with_carrier_name(delay_records(flights), carriers)


def join_dimensions(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return delay records enriched with airport and carrier names, without commas for CSV output.

    Codes must match exactly, including case and whitespace.
    """
    records = with_airport_names(delay_records(flights), airports)
    lookup = _build_name_lookup(
        carriers, F.col("code"), without_commas(F.col("description"))
    )
    return _with_name(records, lookup, F.col("carrier"), "carrier_name", "")


def find_unmatched_codes(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Find the codes in ``flights`` that have no exact match in their dimension table.

    Each row contains the table name (``master``), the ``code``, its occurrence count (``uses``) and
    a ``suggestion``: a known code that differs only in case or padding, if one exists.
    """
    airport_tag = F.lit("airports")
    carrier_tag = F.lit("carriers")
    codes = F.stack(
        F.lit(3), airport_tag, "origin", airport_tag, "dest", carrier_tag, "carrier"
    )
    grouped_codes = flights.select(codes.alias("master", "code")).groupBy(
        "master", "code"
    )
    known_codes = (
        airports.select(airport_tag, "iata")
        .union(carriers.select(carrier_tag, "code"))
        .toDF("master", "code")
    )
    normalized_code = normalize_code(F.col("code"))
    suggestions = known_codes.groupBy("master", normalized_code.alias("loose")).agg(
        F.min("code").alias("suggestion")
    )
    unmatched = grouped_codes.agg(F.count("*").alias("uses")).join(
        known_codes, ["master", "code"], "left_anti"
    )
    report = unmatched.withColumn("loose", normalized_code).join(
        suggestions, ["master", "loose"], "left"
    )
    return report.select("master", "code", "uses", "suggestion")
