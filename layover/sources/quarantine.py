"""Write valid rows and quarantine rejected lines in a single pass over the input."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layover.schemas import to_ddl

REJECTED_LINE_SCHEMA = {"file_name": "string", "line": "string", "reason": "string"}

log = logging.getLogger(__name__)


def write_with_quarantine(
    lines: DataFrame, columns: Mapping[str, Column], reason: Column, path: str
) -> DataFrame:
    """Write ``columns`` for lines with a null ``reason`` to the ``rows=valid`` partition, and all other
    lines to ``rows=rejected``. Log a warning with the count if any are rejected, and return the valid
    rows read back from ``path``."""
    validated = lines.withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    rows = validated.select(
        *[column.alias(name) for name, column in columns.items()],
        F.when(~is_valid, F.struct(*REJECTED_LINE_SCHEMA)).alias("rejected"),
        F.when(is_valid, "valid").otherwise("rejected").alias("rows"),
    )
    metrics = Observation()
    observed = rows.observe(
        metrics, F.count("rejected").alias("rejected"), F.count("*").alias("lines")
    )
    observed.write.partitionBy("rows").parquet(path)
    if metrics.get["rejected"]:
        log.warning(
            "%d of %d lines were rejected; see %s",
            metrics.get["rejected"],
            metrics.get["lines"],
            path,
        )
    return filter_valid_rows(lines.sparkSession.read.schema(rows.schema).parquet(path))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep the valid rows of a table written by ``write_with_quarantine``. Return other tables unchanged."""
    if df.columns[-2:] != ["rejected", "rows"]:
        return df
    return df.filter(F.col("rows") == "valid").drop("rejected", "rows")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line`` and ``reason`` for the lines rejected by ``write_with_quarantine``."""
    df = spark.read.schema(
        f"rejected struct<{to_ddl(REJECTED_LINE_SCHEMA)}>, rows string"
    ).parquet(path)
    return df.filter(F.col("rows") == "rejected").select("rejected.*")
