"""Readers for Parquet input tables, including tables written by other jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.filesystem import StorageDirectory
from layover.operators.relational import digest
from layover.schemas import SchemaSpec
from layover.sources.quarantine import filter_valid_rows
from layover.sources.versions import VersionStore

# Every Parquet file starts with the magic number followed by the first byte of a header.
PARQUET_MAGIC_PREFIX = "PAR1\x15"


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds Parquet data, based on its extension or a file's magic bytes."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (
        StorageDirectory(spark, path).first_data_bytes(len(PARQUET_MAGIC_PREFIX))
        == PARQUET_MAGIC_PREFIX.encode()
    )


def files_digest(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file under a path, without reading contents."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return digest(files.select("path", "length", "modificationTime"))


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, using the latest version if it is versioned and excluding rejected rows."""
    version_store = VersionStore(spark, path)
    return filter_valid_rows(
        spark.read.parquet(version_store.latest() if version_store.in_use() else path)
    )


def read_table(
    spark: SparkSession, path: str, schema: SchemaSpec, optional: Collection[str] = ()
) -> DataFrame:
    """Read and cast the columns in ``schema``. Only ``optional`` ones may be missing; they default to null."""
    df = open_table(spark, path)
    missing_columns = {name: F.lit(None) for name in optional if name not in df.columns}
    return df.withColumns(missing_columns).selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )
