"""Read airport and carrier master data: quoted CSV with embedded quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.schemas import AIRPORT_SCHEMA, CARRIER_SCHEMA, SchemaSpec, to_ddl
from layover.sources.headers import drop_headers
from layover.sources.tables import is_table, read_table
from layover.sources.text import read_numbered_lines
from layover.workspace import materialize


def _read_master(
    spark: SparkSession, path: str, file_type: str, schema: SchemaSpec
) -> DataFrame:
    if is_table(spark, path):
        return read_table(spark, path, {"line_id": "bigint", **schema})
    lines = drop_headers(read_numbered_lines(spark, path), file_type).filter(
        F.col("line") != ""
    )
    record = F.from_csv("line", to_ddl(schema), {"escape": '"'})
    # Materialize to allow broadcast joins, since Spark cannot estimate the size of numbered lines.
    return materialize(
        lines.select("line_id", record.alias("entry")).select("line_id", "entry.*")
    )


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id`` and the seven fields of each airport record. Empty CSV fields become null."""
    return _read_master(spark, path, "airports", AIRPORT_SCHEMA)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``code`` and ``description`` for each carrier record."""
    return _read_master(spark, path, "carriers", CARRIER_SCHEMA)
